"""Personal data in texts: fixed patterns, and a conditional random field for what has no fixed pattern.

The field labels words by their shape and that of their neighbours. It is
trained from a small table of labelled sentences and decoded by Viterbi in
numpy batches.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.crf import Chains, fit_chains, viterbi

PATTERN_KINDS = ("email", "ip", "card", "phone")
OUTSIDE = "-"
#: Marks the labels of a span's second and later words.
_MORE = "+"
# The local part is found from the @ backwards, and numbers are taken whole, so that long runs of letters or digits cost no more than others.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_EDGE = " .,;:!?()[]\"'"
_KEPT_WORDS = 500_000
#: By how much each word of a find must be likelier to be one (as a log of odds), so that words unlike all labelled ones aren't.
_CAUTION = 0.9

#: Labelled sentences, {kind:text}; people and numbers are made up.
LABELLED = """
Please ask {name:Mr. John Miller} about the invoice.
We met {name:Mrs. Mary Jones} in the hall and went on.
The results were read by {name:Dr. Susan Clark} at noon.
{name:Ms. Laura Hill} wrote to the office in May.
A letter from {name:Mr. Brown} came on Monday.
Then {name:Dr. Frank White} and {name:Ms. Emma King} left.
Is {name:Mr. David Scott} at home? Tell {name:Mrs. Green} too.
Gestern hat {name:Herr Peter Schmidt} angerufen.
Bitte fragen Sie {name:Frau Anna Weber} nach dem Termin.
{name:Herr Braun} kommt morgen nicht.
Dort wohnt {name:Frau Lena Vogel} mit {name:Herr Otto Lang}.
Hier, {name:Mme Claire Martin} a signé la lettre.
Nous avons vu {name:Mme Dubois} au marché.
La carta de {name:Sra. Carmen Ruiz} llegó ayer.
Ayer {name:Sr. Luis Gil} y {name:Sra. Ana Vega} hablaron.
El informe de {name:Sr. Pablo Torres} es largo.
Her SSN is {national_id:123-45-6789} and must stay secret.
My social security number: {national_id:987-65-4321}.
SSN {national_id:219-09-9999} was on the form.
The number {national_id:078-05-1120} was printed on the card.
Pay to IBAN {account:DE89 3704 0044 0532 0130 00} by Friday.
IBAN: {account:GB29 NWBK 6016 1331 9268 19}.
Konto {account:DE12 5001 0517 0648 4898 90} bitte verwenden.
Virement sur {account:FR76 3000 6000 0112 3456 7890 189} avant lundi.
Nuestra cuenta es {account:ES91 2100 0418 4502 0005 1332} desde hoy.
IBAN {account:DE89370400440532013000} is ours.
The house on the hill was old. Its door was red.
In 1999 there were 120 people, 45 dogs and 3 cats.
The meeting is on 2024-05-17 at 10:30 in room 12-B.
Version 2.10.4 of the tool fixes 17 bugs (see #1234).
Is it? Yes. The. Of the. And then there was rain.
New York and San Francisco are far apart.
Der Zug nach Berlin ist 15 Minuten zu spät.
Le chat dort. La maison est grande. Elle est belle.
El perro come. La casa es de Madrid. No hay nada.
| a | b | 12 | 13 | c | Total | 100 |
Call 555-1234 or see page 12-13 of the book.
Copyright 2021 The Authors. All rights reserved.
const x = foo(12, 34); return x + 1;
Chapter 3. The King of the North. He was tall, dark and 40.
Orders 1000-2000 cost $15.99 each; 10% off on Monday.
AB12 is a part number and X99 another, 3704 0044 are lots.
Es war einmal ein König. Der Mann, die Frau und das Kind.
Red Red Red Red Red Red blue blue blue.
Der Der Der Der Der mann. Und, Und, Und, Und, so.
The The The The The the. Stone. Stone. Stone. Stone. Stone.
Licensed under the GNU General Public License, version 3.
Apache License, Version 2.0, January 2004, of the Apache Software Foundation.
A Short History Of The Old City And Its Walls
United States of America, European Union and Bank of England met.
Les Les Les Les Les gens. El El El El El hombre.
Monsieur le président est parti. Madame est servie.
"""


#: What stands around a key in a text, and whether the key is a secret.
KEYS = [('and then token = "', True, '" in the file'), ('token = "', True, '"'), ("api_key = '", True, "' # mine"), ('He wrote secret = "', True, '" there.'),
        ("The password is ", True, " for now."), ('{"access_token": "', True, '"}'), ("Der Code token = ", True, " ist geheim"), ("See commit ", False, " for the change."),
        ("commit ", False, " was wrong"), ("The checksum sha256 ", False, " is right")]


def labelled_sentences(spark: SparkSession) -> DataFrame:
    """The small table that comes with the library: text and spans (kind, start, end)."""
    rows = []
    for line in LABELLED.strip().splitlines():
        text, spans = "", []
        for before, kind, inside in re.findall(r"([^{]*)(?:\{(\w+):([^}]*)\})?", line):
            text += before
            if kind:
                spans.append((kind, len(text), len(text) + len(inside)))
                text += inside
        rows.append((text, spans))
    # Keys for machines look random; those of program versions are no secrets.
    for i, (before, kind, after) in enumerate(KEYS * 3):
        key = hashlib.sha256(f"{i}".encode()).hexdigest()[:(40, 32, 64)[i % 3]]
        rows.append((before + key + after, [("secret", len(before), len(before) + len(key))] if kind else []))
    # Lists and stutters of capital words name nobody, however long they are.
    rows += [(f"{word} " * 40 + after, []) for word in ("Stone", "Und", "Éeau.", "Nd,", "Is") for after in ("of it", "Der Wald.")]
    return spark.createDataFrame(rows, "text string, spans array<struct<kind:string,start:int,end:int>>")


class _Shapes(dict):
    """What stands for a character in the shape of a word."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "9" if c.isdigit() else "X" if c.isupper() else "x" if c.isalpha() else c
        return self[code]


_SHAPES = _Shapes()
_SAME_LETTERS = re.compile(r"([Xx])\1+")
_SWITCH = re.compile(r"9(?=[Xx])|[Xx](?=9)")


def _word_class(word: str) -> tuple[str, str, bool]:
    """All that the field looks at in a word: its shape, its letters, and whether a mark ends it."""
    core = word.strip(_EDGE)
    return _SAME_LETTERS.sub(r"\1", core.translate(_SHAPES)), core.lower(), word[-1] in ".,;:!?"


def _word_features(shape: str, letters: str, ends: bool) -> list[str]:
    return ["any", f"shape {shape}", f"short {re.sub(r'(.)\1+', r'\1', shape)}", f"word {letters}", f"ends {ends}",
            f"digits {min(9, shape.count('9'))}", f"mixed {min(4, len(_SWITCH.findall(shape)) // 3)}"]


def _near(features: list[str], offset: int) -> list[str]:
    return [f"{offset} {f}" for f in features]


def fit_personal_data(labelled: DataFrame, max_rows: int = 5000) -> Chains:
    """Train the field on labelled sentences, of which ``max_rows`` are read at most."""
    examples = []
    for row in labelled.select("text", "spans").where("text is not null").limit(max_rows).collect():
        words = [(m.start(), m.end(), _word_features(*_word_class(m[0]))) for m in re.finditer(r"\S+", row["text"])]
        example = []
        for i, (start, end, features) in enumerate(words):
            around = _near(features, 0)
            around += _near(words[i - 1][2] if i else ["edge"], -1)
            around += _near(words[i + 1][2] if i + 1 < len(words) else ["edge"], 1)
            kind = next((_MORE * (s["start"] < start) + s["kind"] for s in row["spans"] or () if s["start"] < end and start < s["end"]), OUTSIDE)
            example.append((around, kind))
        examples.append(example)
    # A word seen once says more about its sentence than about other texts.
    often = Counter(f for example in examples for features, _ in example for f in features)
    return fit_chains([[([f for f in features if " word " not in f or often[f] > 1], kind) for features, kind in example]
                       for example in examples])


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all e-mail and IP addresses, card and phone numbers, in order."""
    found, last = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[last:m.start()]
            size = len(before) - len(before.rstrip(_LOCAL))
            last = m.end() if size else m.start()
            if size:
                found.append((m.start() - size, 0, m.end()))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


class _Numbers(dict):
    """Numbers of words, equal for words that the field can't tell apart."""

    def __init__(self, known: set[str]):
        self.known, self.classes = known, {}

    def __missing__(self, word: str) -> int:
        shape, letters, ends = _word_class(word)
        self[word] = self.classes.setdefault((shape, letters if letters in self.known else "", ends), len(self.classes))
        return self[word]


class _Tagger:
    """Labels the words of many texts at once; numbers are kept per word, up to a number of words."""

    def __init__(self, model: Chains):
        self.model, self.outside = model, model.labels.index(OUTSIDE) if OUTSIDE in model.labels else 0
        self.edge = np.array([model.score(_near(["edge"], o)) for o in (-1, 1)])
        reach = np.ptp(np.concatenate([model.follow.ravel(), model.first, model.last]))
        #: Where another label trails by more than this, no path through it can be the best.
        self.sure = 2 * reach + 1e-6
        self.clear()

    def clear(self) -> None:
        self.seen = _Numbers({f.split(" word ", 1)[1] for f in self.model.features if " word " in f})
        self.scores: list[np.ndarray] = []

    def _lead(self, scores: np.ndarray) -> np.ndarray:
        """By how much being outside leads the other labels."""
        return scores[..., self.outside] - np.delete(scores, self.outside, axis=-1).max(axis=-1, initial=-np.inf)

    def __call__(self, texts: list[list[str]]) -> list[tuple[int, np.ndarray]]:
        """For each text with a find, its number and the labels of its words."""
        if len(self.seen) > _KEPT_WORDS:
            self.clear()
        words = list(chain.from_iterable(texts))
        if not words:
            return []
        number = np.fromiter(map(self.seen.__getitem__, words), dtype=np.int64, count=len(words))
        for shape, letters, ends in list(self.seen.classes)[len(self.scores):]:
            features = _word_features(shape, letters, ends)
            self.scores.append(np.array([self.model.score(_near(features, o)) for o in (1, 0, -1)]))
        known = np.array(self.scores)
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        starts, stops = (ends - lengths)[lengths > 0], ends[lengths > 0] - 1
        # The leads of a word's parts add up to no more than its own lead, so most words are settled by three numbers.
        lead, edge = self._lead(known), self._lead(self.edge)
        before, after = np.roll(lead[number, 2], 1), np.roll(lead[number, 0], -1)
        before[starts], after[stops] = edge
        at = np.flatnonzero(lead[number, 1] + before + after + _CAUTION <= self.sure)
        if not len(at):
            return []
        doc = np.repeat(np.arange(len(texts)), lengths)
        part = known[number[at], 1]
        part += np.where(np.isin(at, starts)[:, None], self.edge[0], known[number[at - 1], 2])
        part += np.where(np.isin(at, stops)[:, None], self.edge[1], known[number[(at + 1) % len(words)], 0])
        part[:, self.outside] += _CAUTION
        # Words between two that are surely outside are chains of their own.
        new = np.append(True, (np.diff(at) > 1) | (np.diff(doc[at]) > 0))
        begin = np.flatnonzero(new)
        follow, first, last = self.model.follow, self.model.first, self.model.last
        size = np.diff(np.append(begin, len(at)))
        head, tail = at[begin], at[begin + size - 1]
        part[begin] += np.where(np.isin(head, starts)[:, None], first, follow[self.outside])
        part[begin + size - 1] += np.where(np.isin(tail, stops)[:, None], last, follow[:, self.outside])
        none = np.zeros(len(first))
        labels = np.full(len(words), self.outside)
        labels[at] = viterbi(part, begin, size, follow, none, none)
        return [(i, labels[ends[i] - lengths[i]:ends[i]]) for i in np.unique(doc[labels != self.outside]).tolist()]


def _word_spans(text: str, labels: np.ndarray, names: tuple[str, ...]) -> list[tuple[int, str, int]]:
    """(start, kind, end) of words labelled as a kind and the further words of that kind, without the punctuation around them."""
    spans: list[list] = []
    before = OUTSIDE
    for m, label in zip(re.finditer(r"\S+", text), labels.tolist()):
        name = names[label]
        if name.startswith(_MORE):
            if before.lstrip(_MORE) == name[1:]:
                spans[-1][2] = m.end()
            else:  # further words without a first one are no find
                name = OUTSIDE
        elif name != OUTSIDE:
            spans.append([m.start(), name, m.end()])
        before = name
    trimmed = []
    for start, kind, end in spans:
        part = text[start:end]
        start += len(part) - len(part.lstrip(_EDGE))
        end -= len(part) - len(part.rstrip(_EDGE))
        if start < end:
            trimmed.append((start, kind, end))
    return trimmed


def find_personal_data(docs: DataFrame, model: Chains, text: str = "text", output: str = "personal_data") -> DataFrame:
    """Add an array of (kind, start, end, by_pattern), in order, for each whole text.

    Offsets count code points, the end is exclusive. What the field finds is
    added where no pattern has found anything. A null text is empty; a column
    named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    taggers: list[_Tagger] = []
    kinds = [*PATTERN_KINDS, *(k for k in model.labels if k not in PATTERN_KINDS)]
    row = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")
    def found(column: pa.Array) -> pa.Array:
        if not taggers:
            taggers.append(_Tagger(shared.value))
        tagger, out, group, size = taggers[0], [], [], 0
        model = tagger.model

        def tag() -> None:
            for i, labels in tagger([words for _, _, words in group]):
                at, value, _ = group[i]
                taken = out[at]
                out[at] = sorted(taken + [(s, kinds.index(k), e) for s, k, e in _word_spans(value, labels, model.labels)
                                          if not any(a < e and s < b for a, _, b in taken)])
            group.clear()

        for value in column:
            value = value.as_py() or ""
            group.append((len(out), value, value.split()))
            size += len(group[-1][2])
            out.append(pattern_spans(value))
            if size > 1 << 18:
                tag()
                size = 0
        tag()
        flat = list(chain.from_iterable(out))
        rows = pa.StructArray.from_arrays(
            [pa.array([kinds[k] for _, k, _ in flat], pa.string()), pa.array([s for s, _, _ in flat], pa.int32()),
             pa.array([e for _, _, e in flat], pa.int32()), pa.array([k < len(PATTERN_KINDS) for _, k, _ in flat], pa.bool_())], fields=list(row))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, out)]), pa.int32()), rows)

    return docs.withColumn(output, found(F.col(text)))
