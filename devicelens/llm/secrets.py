"""Secrets in texts: rules for the known forms, and a character network for what looks like them.

Every run of key-like characters with a digit is a candidate. A small convolutional network reads the
candidate with the characters around it. It learns from all findings of the rules. Its threshold lies half-way between the
highest that still finds a stated share of held-out findings and the other candidates below that. Spans it accepts are added; spans of the rules always stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import cut, map_texts

# Kind, pattern, the group whose length counts, and the least length. Matches that are too short are dropped.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = [*(rule[0] for rule in RULES), "likely"]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
BEFORE, AFTER, WINDOW, STRIDE = 24, 8, 96, 64
WIDTH, FILTERS = 5, 24
SYMBOLS = " \"'=:+/-_.,"
SCALES = np.geomspace(0.05, 5, 40)
EDGES = np.append(0, 1 / (1 + np.exp(-np.arange(-20, 20, 0.01))))  # scores at which held-out runs are counted
CHANNELS = 26 + 1 + 1 + len(SYMBOLS) + 1  # letters, upper case, digit, symbols, anything else

Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by start and then in the order of the rules."""
    found = [(kind, m.start(), m.end()) for kind, pattern, group, least in RULES for m in pattern.finditer(text)
             if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int, str]]:
    """(start, end, the run with the characters around it)."""
    return [(m.start(), m.end(), text[max(0, m.start() - BEFORE):m.start()].rjust(BEFORE) + m[0]
             + text[m.end():m.end() + AFTER]) for m in CANDIDATE.finditer(text)]


def overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(s < end and start < e for _, s, e in spans)


def _channel_table() -> np.ndarray:
    table = np.zeros((129, CHANNELS), np.float32)
    table[1:, -1] = 1
    for code in range(1, 128):
        c = chr(code)
        at = ord(c.lower()) - 97 if c.isalpha() else 27 if c.isdigit() else 28 + SYMBOLS.find(c) if c in SYMBOLS else -1
        table[code] = 0
        table[code, at] = 1
        table[code, 26] = c.isupper()
    return table


TABLE = _channel_table()


def patches(windows: list[str]) -> np.ndarray:
    """windows x positions x (WIDTH characters in channels); 0 stands for padding, 128 for other scripts."""
    codes = np.zeros((len(windows), WINDOW), np.int64)
    for row, text in zip(codes, windows):
        row[:len(text)] = [min(ord(c), 128) for c in text]
    view = np.lib.stride_tricks.sliding_window_view(TABLE[codes], WIDTH, axis=1)
    return view.reshape(len(windows), WINDOW - WIDTH + 1, -1)


@dataclass
class SecretNetwork:
    """Convolution, rectifier, maximum over positions, logistic output."""
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray       # weights of the filters, then the bias
    scale: float = 1.0    # calibration of the output
    threshold: float = 1.1
    runs: int = 0         # that it was fitted on

    def logits(self, windows: list[str]) -> np.ndarray:
        out = [np.maximum((patches(windows[i:i + 256]) @ self.filters + self.shift).max(1), 0) @ self.out[:-1]
               for i in range(0, len(windows), 256)]
        return np.concatenate([*out, np.zeros(0)]) + self.out[-1]

    def scores(self, runs: list[str]) -> np.ndarray:
        """Long runs are read in overlapping windows; the highest score counts."""
        parts = [(i, run[k:k + WINDOW]) for i, run in enumerate(runs)
                 for k in range(0, max(1, len(run) - WINDOW + STRIDE), STRIDE)]
        best = np.zeros(len(runs))
        if parts:
            z = self.logits([part for _, part in parts]) * self.scale
            np.maximum.at(best, [i for i, _ in parts], 1 / (1 + np.exp(-np.clip(z, -500, 500))))
        return best


# Applies a function to each part of the runs, as (number of the part, secrets, other runs), and returns all results.
EachPart = Callable[[Callable[[int, list[str], list[str]], np.ndarray]], list[np.ndarray]]


def _split(part: int, runs: list[str]) -> tuple[list[str], list[str]]:
    """The first window of the runs to learn from, and the third that is held out."""
    return [r[:WINDOW] for i, r in enumerate(runs) if (i + part) % 3], [r for i, r in enumerate(runs) if not (i + part) % 3]


def _pass(slots: list[np.ndarray], step: float, windows: list[str], y: np.ndarray, weight: np.ndarray,
          rng: np.random.Generator, rate: float) -> float:
    """One pass of Adam over the windows. slots hold filters, shift and output, then their first and second moments."""
    net, first, second = SecretNetwork(*slots[:3]), slots[3:6], slots[6:]
    windows = np.array(windows, object)
    for at in np.array_split(rng.permutation(len(y)), -(-len(y) // 128)):
        x = patches(list(windows[at]))
        raw = x @ net.filters + net.shift
        where = raw.argmax(1)
        top = np.take_along_axis(raw, where[:, None], 1)[:, 0]
        hidden = np.maximum(top, 0)
        z = hidden @ net.out[:-1] + net.out[-1]
        error = (1 / (1 + np.exp(-z)) - y[at]) * weight[at] / len(at)
        back = (error[:, None] * net.out[:-1] * (top > 0)).astype(np.float32)
        picked = x[np.arange(len(at))[:, None], where]  # windows x filters x inputs
        gradients = [np.einsum("nf,nfi->if", back, picked), back.sum(0), np.append(error @ hidden, error.sum())]
        step += 1
        for slot, g, m, v in zip(slots, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            slot -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(slot.dtype)
    return step


def _fit(each: EachPart, recall: float = 0.98, epochs: int = 12, rate: float = 0.01, seed: int = 7) -> SecretNetwork:
    """In each epoch every part goes on from the same network; the mean of what they learned is the next one."""
    rng = np.random.default_rng(seed)
    net = SecretNetwork(rng.normal(0, 0.1, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
                        np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS + 1))
    sizes = sum(each(lambda part, *kinds: np.array([len(r) for runs in kinds for r in _split(part, runs)])), np.zeros(4, int))
    net.runs = int(sizes.sum())
    if min(sizes[:2].sum(), sizes[2:].sum()) < 6 or not sizes.all():
        return net
    yes, yes_held, no, _ = sizes
    slots = [net.filters, net.shift, net.out]
    slots += [np.zeros_like(s) for s in slots * 2]
    step = 0.0
    for epoch in range(epochs):
        def learn(part: int, found: list[str], other: list[str]) -> np.ndarray:
            found, other = _split(part, found)[0], _split(part, other)[0]
            y, mine = np.repeat([1.0, 0.0], [len(found), len(other)]), [s.copy() for s in slots]
            weight = (yes + no) / 2 / np.where(y == 1, yes, no)
            last = _pass(mine, step, [*found, *other], y, weight, np.random.default_rng([seed, epoch, part]), rate) if len(y) else step
            return np.concatenate([*(s.ravel() for s in mine), [last, 1]]) * len(y)
        *mean, step, count = sum(each(learn))
        ends = np.cumsum([s.size for s in slots])
        slots = [(part / count).reshape(s.shape).astype(s.dtype) for part, s in zip(np.split(np.array(mean), ends[:-1]), slots)]
        step /= count
    net.filters, net.shift, net.out = slots[:3]

    def losses(part: int, found: list[str], other: list[str]) -> np.ndarray:
        held = [_split(part, runs)[1] for runs in (found, other)]
        z = net.logits([r[:WINDOW] for runs in held for r in runs]) * np.repeat([1.0, -1.0], [len(runs) for runs in held])
        return np.logaddexp(0, -SCALES[:, None] * z).sum(1)
    net.scale = float(SCALES[sum(each(losses)).argmin()])

    def cells(part: int, found: list[str], other: list[str]) -> np.ndarray:
        """How many held-out runs of either kind have a score from each edge on."""
        return np.concatenate([np.bincount(np.searchsorted(EDGES, net.scores(_split(part, runs)[1]), "right") - 1, minlength=len(EDGES))
                               for runs in (found, other)])
    secret, rest = np.split(sum(each(cells)), 2)
    highest = int(np.searchsorted(np.cumsum(secret), int((1 - recall) * yes_held), "right"))
    below = np.flatnonzero(rest[:highest])
    net.threshold = float((EDGES[highest] + (EDGES[below[-1] + 1] if len(below) else 0)) / 2)
    return net


def fit(found: list[str], other: list[str], **options) -> SecretNetwork:
    """Train on runs that are secrets and runs that are not; a third of each calibrates and sets the threshold.

    With fewer than six of either kind nothing can be learned and the network accepts nothing.
    """
    return _fit(lambda step: [step(0, found, other)], **options)


def train(docs: DataFrame, text: str = "text", part_runs: int = 4_000) -> SecretNetwork:
    """Fit on all different runs of all texts; tasks learn from about part_runs of them each."""
    def build():
        def pick(values: list) -> dict:
            out = []
            for value in values:
                spans = rule_spans(value or "")
                out.append([{"run": run, "found": overlaps(a, b, spans)} for a, b, run in candidates(value or "")])
            return {"runs": out}
        return pick
    runs = map_texts(docs.select(text), text, build, "runs array<struct<run string, found boolean>>") \
        .select(F.explode("runs").alias("r")).select("r.run", "r.found").distinct()
    runs = cut(runs.withColumn("hash", F.xxhash64("run")))
    runs = runs.withColumn("part", F.pmod("hash", F.lit(max(1, -(-runs.count() // part_runs)))))

    def each(step: Callable[[int, list[str], list[str]], np.ndarray]) -> list[np.ndarray]:
        def run(table: pa.Table) -> pa.Table:
            table = table.sort_by([("hash", "ascending"), ("run", "ascending")])
            kinds = [table.filter(pc.equal(table["found"], kind))["run"].to_pylist() for kind in (True, False)]
            part = table["part"][0].as_py()
            return pa.table({"part": [part], "result": [step(part, *kinds).astype(float).tolist()]})
        found = runs.groupBy("part").applyInArrow(run, "part long, result array<double>").collect()
        return [np.array(r["result"]) for r in sorted(found, key=lambda r: r["part"])]
    return _fit(each)


def find_spans(texts: list, network: SecretNetwork) -> list[list[Span]]:
    """All spans of each text: those of the rules and, as kind ``likely``, what only the network accepts."""
    found = [rule_spans(t or "") for t in texts]
    rest = [(i, *c) for i, t in enumerate(texts) for c in candidates(t or "") if not overlaps(c[0], c[1], found[i])]
    for (i, start, end, _), score in zip(rest, network.scores([run for *_, run in rest])):
        if score >= network.threshold:
            found[i] = sorted([*found[i], ("likely", start, end)], key=lambda s: (s[1], KINDS.index(s[0])))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame, network: SecretNetwork, text: str = "text") -> DataFrame:
    """The other columns of docs, ``secrets`` (array of kind, start, end) and ``rules_sha256``.

    rules_sha256 is the digest of the rules' spans alone, written as kind:start:end and joined by commas.
    Null text counts as empty.
    """
    def build():
        def scan(values: list) -> dict:
            found = find_spans(values, network)
            rules = [joined([s for s in spans if s[0] != "likely"]) for spans in found]
            return {"secrets": [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found],
                    "rules_sha256": [hashlib.sha256(r.encode()).hexdigest() for r in rules]}
        return scan
    return map_texts(docs, text, build, "secrets array<struct<kind string, start long, end long>>, rules_sha256 string")


def redact(text: str | None, spans: list[Span], mark: str = "[secret]") -> str | None:
    """The text with every span, overlapping ones together, replaced by a mark."""
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, network: SecretNetwork, text: str = "text") -> DataFrame:
    """docs with the secrets in the text replaced; null texts stay null."""
    build = lambda: lambda values: {text: [redact(t, s) for t, s in zip(values, find_spans(values, network))]}
    return map_texts(docs, text, build, f"`{text}` string").select(*docs.columns)
