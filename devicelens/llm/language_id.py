"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, counted on labelled texts and then
frozen. The chance of a byte comes from the longest context known; a byte never seen there escapes to the
next shorter one. The language whose tree codes the whole text in the fewest bits wins.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import hash_part, map_texts

DEPTH = 3
NOT_LETTERS = re.compile(r"[\W\d_]+")
SLOTS = 1 << 21
LEAD = b" " * DEPTH


def letters(text: str | None) -> bytes:
    """Lower-cased runs of letters with one space around each; empty if the text has no letter."""
    text = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {text} ".encode() if any(c.isalpha() for c in text) else b""


def grams(texts: list[bytes]) -> Counter:
    """How often each string of up to DEPTH + 1 bytes occurs; the byte before a text's first is a space."""
    out = Counter()
    for text in texts:
        text = LEAD + text
        for n in range(1, DEPTH + 2):
            out.update([text[i - n + 1:i + 1] for i in range(DEPTH, len(text))])
    return out


class ContextTree:
    """Frozen statistics of one language; bits(gram) codes the last byte after the bytes before it."""

    def __init__(self, counts: Counter):
        self.counts = counts
        self.total, self.kinds = Counter(), Counter()
        for gram, n in counts.items():
            self.total[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1

    def bits(self, gram: bytes) -> float:
        context, cost = gram[:-1], 0.0
        while True:
            known = self.total.get(context, 0)
            if known:
                room = known + self.kinds[context]  # an escape counts as often as there are different bytes
                if n := self.counts.get(context + gram[-1:], 0):
                    return cost + float(np.log2(room / n))
                cost += float(np.log2(room / self.kinds[context]))
            if not context:
                return cost + 8.0
            context = context[1:]


@dataclass
class LanguageModel:
    """Code lengths of all four-byte strings seen in training, in a table addressed by a hash.

    Strings that are not in the table are worked out from the trees.
    """
    trees: dict[str, ContextTree]
    names: list[str] = field(init=False)

    def __post_init__(self):
        self.names = sorted(self.trees)
        full = sorted({g for t in self.trees.values() for g in t.counts if len(g) == DEPTH + 1})
        self.keys, self.row = np.zeros(SLOTS, np.uint32), np.full(SLOTS, -1, np.int32)
        keys = np.frombuffer(b"".join(full), ">u4").astype(np.uint32)
        at = self.slot(keys)
        self.keys[at], self.row[at] = keys, np.arange(len(keys))
        self.table = np.array([[self.trees[n].bits(g) for n in self.names] for g in full], np.float32).reshape(-1, len(self.names))

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2_654_435_761)) >> np.uint32(32 - SLOTS.bit_length() + 1)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """texts x languages: bits for each whole text."""
        out = np.zeros((len(texts), len(self.names)))
        start = 0
        while start < len(texts):  # a few megabytes at a time, but whole texts
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) <= 2_000_000):
                size += len(texts[stop])
                stop += 1
            raw = np.frombuffer(LEAD + LEAD.join(texts[start:stop]), np.uint8).astype(np.uint32)
            keys = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:] if len(raw) > 3 else raw[:0]
            at = self.slot(keys)
            rows = np.where(self.keys[at] == keys, self.row[at], -1)
            new, back = np.unique(keys[rows < 0], return_inverse=True)
            rows[rows < 0] = len(self.table) + back
            more = [[self.trees[n].bits(int(g).to_bytes(4, "big")) for n in self.names] for g in new]
            table = np.concatenate([self.table, np.array(more, np.float32).reshape(-1, len(self.names))])
            first = 0
            for i in range(start, stop):
                out[i] = [table[rows[first:first + len(texts[i])], k].sum(dtype=np.float64) for k in range(len(self.names))]
                first += len(texts[i]) + DEPTH
            start = stop
        return out

    def predict(self, texts: list) -> tuple[list[str], np.ndarray]:
        """(language, score) of each text; ``und`` and 0 without letters.

        The score is the share of the best language if each is weighed by its mean chance for a byte.
        """
        plain = [letters(t) for t in texts]
        bits = self.code_lengths(plain) / np.maximum(1, [len(t) for t in plain])[:, None]
        names = [self.names[k] if t else "und" for k, t in zip(bits.argmin(1), plain)]
        weight = np.exp2((bits.min(1, keepdims=True) - bits) * 4)
        return names, np.where([bool(t) for t in plain], 1 / weight.sum(1), 0.0)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 300,
          max_total: int = 20_000) -> LanguageModel | None:
    """Count contexts on about max_texts texts of each language, chosen by their hash, max_total in all.

    Rows without language or text are left out; None if nothing is left.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    sizes = {r[lang]: r["count"] for r in known.groupBy(lang).count().collect()}  # a row for each language
    each = min(max_texts, max_total / max(1, len(sizes)))
    if not sizes:
        return None
    rates = known.sparkSession.createDataFrame(
        [(name, each / n) for name, n in sizes.items()], "_lang string, _rate double")
    some = known.join(F.broadcast(rates), F.col(lang) == F.col("_lang")) \
        .where(hash_part(text) < F.col("_rate")).select(lang, text).distinct()
    texts: dict[str, list[bytes]] = {name: [] for name in sizes}
    for row in some.collect():
        texts[row[0]].append(letters(row[1]))
    return LanguageModel({name: ContextTree(grams(own)) for name, own in texts.items() if any(own)} or
                         {min(sizes): ContextTree(Counter())})


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The other columns of docs, ``lang_pred`` and ``score``. Without a model every text is ``und``."""
    def build():
        def predict(values: list) -> dict:
            names, scores = model.predict(values) if model else (["und"] * len(values), np.zeros(len(values)))
            return {"lang_pred": names, "score": scores}
        return predict
    return map_texts(docs, text, build, "lang_pred string, score double")
