"""Find faults in chat conversations and repair their structure with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant in turns, ending with the assistant.
Each turn becomes a symbol of its role and fault, so all that decides a repair is a conversation's symbol string.
Pairs of symbols that recur in these strings become rules (Re-Pair), and pairs of rules become rules again. Each
rule has one matrix: for every state before and after it, the least cost and the letters of the edits. A rule's
matrix is the min-plus product of its two parts, worked out once for all conversations in a task that contain it.
Letters are kept as ropes, so a rule of a million turns costs no more than its two parts.

Edits are K (keep, free), R (change the role to user or assistant), D (delete) and I (insert an empty turn). Blank
and repeated turns must go. A truncated turn may stay at a cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from devicelens.llm.common import cut, map_texts

BLANKS = " \t\n\x0b\x0c\r"
RUN = 4096  # turns joined to a string at once
LONGEST_TEXT = 1 << 12  # letters kept as plain text before ropes begin
MOST_RULES = 100_000  # a task starts a new grammar beyond it

KEEP, ROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1  # costs
ROLES = "sua"  # first letters; any other role is the fourth
SOUND, CUT_OFF, REPEATED, BLANK = range(4)  # faults; the symbol is 4 * role + fault
START, SYSTEM, USER, ASSISTANT = range(4)  # states: the role of the turn before
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL = np.zeros((4, 4), bool)
LEGAL[[0, 1, 2], [1, 2, 1]] = True  # su, ua, au


class Rope:
    """A long text as two parts, either of which may be shared with other ropes."""

    __slots__ = ("left", "right", "size")

    def __init__(self, left, right):
        self.left, self.right, self.size = left, right, len(left) + len(right)

    def __len__(self) -> int:
        return self.size

    def __str__(self) -> str:
        parts, rest = [], [self]
        while rest:
            part = rest.pop()
            if isinstance(part, Rope):
                rest += part.right, part.left
            else:
                parts.append(part)
        return "".join(parts)

    def __lt__(self, other) -> bool:
        return _before(self, other)

    def __gt__(self, other) -> bool:
        return _before(other, self)


def _before(a, b) -> bool:
    """Whether text a sorts before b; parts that both share are passed over unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, Rope) and (len(x) >= len(y) or not isinstance(y, Rope)):
            left += x.right, x.left
            right.append(y)
        elif isinstance(y, Rope):
            right += y.right, y.left
            left.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
    return bool(right)


def _join(a, b):
    return a + b if len(a) + len(b) <= LONGEST_TEXT else Rope(a, b)


def product(a, b):
    """Min-plus product; a cell is (cost, letters) or None, and equal costs go to the letters that sort first.

    Two ways of equal cost through the same turns never have letters of which one begins the other, as the longer one
    would hold more inserts. So the first letters of the parts make the first letters of the whole.
    """
    columns = list(zip(*b))
    return tuple(tuple(min([(x[0] + y[0], _join(x[1], y[1])) for x, y in zip(row, column) if x and y], default=None)
                       for column in columns) for row in a)


def _matrix(cells: dict) -> tuple:
    return tuple(tuple(cells.get((i, j)) for j in range(4)) for i in range(4))


NOTHING = {(i, i): (0, "") for i in range(4)}
_once = _matrix(NOTHING | {(i, j): (INSERT, "I") for (i, _), j in NEXT.items() if j != SYSTEM})
INSERTS = product(_once, _once)  # two inserts lead to every state that inserts can reach


def turn_matrix(symbol: int) -> tuple:
    """Inserts before a turn, then one edit of the turn itself."""
    role, fault = ROLES[symbol // 4:symbol // 4 + 1], symbol % 4
    cells = {(i, i): (DELETE, "D") for i in range(4)}
    if fault in (SOUND, CUT_OFF):
        extra = TRUNCATED if fault == CUT_OFF else 0
        for (i, letter), j in NEXT.items():
            ways = [cells[i, j]] if (i, j) in cells else []
            ways += [(KEEP + extra, "K")] if letter == role else []
            ways += [(ROLE + extra, "R")] if letter != "s" else []
            if ways:
                cells[i, j] = min(ways)
    return product(INSERTS, _matrix(cells))


class Grammar:
    """Rules for recurring pairs of symbols, with a matrix for each."""

    def __init__(self):
        self.matrices = [turn_matrix(symbol) for symbol in range(16)]
        self.rules: dict[tuple[int, int], int] = {}

    def rule(self, pair: tuple[int, int]) -> int:
        if pair not in self.rules:
            self.rules[pair] = len(self.matrices)
            self.matrices.append(product(self.matrices[pair[0]], self.matrices[pair[1]]))
        return self.rules[pair]

    def compress(self, strings: list[np.ndarray]) -> list[np.ndarray]:
        """Replace pairs that recur or have a rule, the most frequent first, until none is left.

        All pairs of a round are replaced together; where two overlap, the more frequent one wins.
        """
        if not strings:
            return []
        symbols = np.concatenate([part for s in strings for part in (s.astype(np.int64), [-1])])
        while True:
            joined = (symbols[:-1] << 32) + symbols[1:]
            inside = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
            pairs, which, counts = np.unique(joined[inside], return_inverse=True, return_counts=True)
            known = np.array([divmod(int(p), 1 << 32) in self.rules for p in pairs], bool)
            usable = known | (counts > 1)
            if not usable.any():
                break
            rank = np.empty(len(pairs), np.int64)
            rank[np.lexsort((pairs, -counts, ~usable))] = np.arange(len(pairs))
            ranks = np.full(len(symbols) + 1, len(pairs))  # by position, with room at both ends
            ranks[inside + 1] = np.where(usable, rank, len(pairs))[which]
            best = (ranks[1:-1] < len(pairs)) & (ranks[1:-1] <= ranks[:-2]) & (ranks[1:-1] <= ranks[2:])
            # Neighbours can both be best only within a run of one symbol: every second one is taken.
            at = np.arange(len(best))
            since = at - np.maximum.accumulate(np.where(best, -1, at))
            taken = np.flatnonzero(best & (since % 2 == 1))
            ids = {p: self.rule(divmod(p, 1 << 32)) for p in np.unique(joined[taken]).tolist()}
            symbols[taken] = [ids[p] for p in joined[taken].tolist()]
            symbols = np.delete(symbols, taken + 1)
        ends = np.flatnonzero(symbols < 0)
        return [part[:-1] for part in np.split(symbols, ends + 1)[:-1]]

    def cheapest(self, symbols: np.ndarray) -> tuple[int, str]:
        """Least cost and first letters of the edits that make a string of symbols sound."""
        ways = (_matrix(NOTHING)[START],)
        for symbol in symbols.tolist():
            ways = product(ways, self.matrices[symbol])
        ways = product(ways, INSERTS)[0]
        cost, letters = min(ways[START], ways[ASSISTANT])
        return cost, str(letters)


def _solver():
    grammar = Grammar()

    def solve(strings: list[str]) -> dict[str, list]:
        nonlocal grammar
        if len(grammar.rules) > MOST_RULES:
            grammar = Grammar()
        different = {s: np.frombuffer(s.encode(), np.uint8) - 97 for s in set(strings)}
        packed = dict(zip(different, grammar.compress(list(different.values()))))
        found = {}
        for s, symbols in different.items():
            faults, roles = np.bincount(symbols % 4, minlength=4), symbols // 4
            illegal = len(roles) - 1 - np.count_nonzero(LEGAL[roles[:-1], roles[1:]])
            found[s] = (*faults[[BLANK, REPEATED, CUT_OFF]].tolist(), int(illegal), *grammar.cheapest(packed[s]))
        names = ("blank", "duplicate", "truncated", "illegal", "cost", "audit")
        return {name: [found[s][i] for s in strings] for i, name in enumerate(names)}
    return solve


def _turns(conversations: DataFrame) -> DataFrame:
    """conv_id and what orders and tells apart its turns: turn, role and a digest of the text."""
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role",
                                F.coalesce("text", F.lit("")).alias("text")).withColumn("same", F.md5("text"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of the table (conv_id, turn, role, text).

    Returns conv_id; gaps, the turn numbers missing between the first and the last; how many turns are blank,
    duplicate (role and text seen earlier) or truncated (no closing mark at the end), each counted for its first fault
    in that order; illegal, the neighbours whose roles do not follow one another; cost and audit, the letters of the edits.

    Turns stand by number (null first), then by role and a digest of the text. Null text is blank. A null role, or any
    that begins with another letter than s, u or a, cannot stay. Other columns are ignored.
    """
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    turns = cut(_turns(conversations).withColumn("fault", fault).groupBy("conv_id", "turn", "role", "same", "fault")
                .agg(F.count(F.lit(1)).cast("int").alias("copies")))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    seen = turns.groupBy("conv_id", "role", "same").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("same").alias("s"), "first")
    turns = turns.join(seen, turns["conv_id"].eqNullSafe(seen["c"]) & turns["role"].eqNullSafe(seen["r"])
                       & (turns["same"] == seen["s"]), "left")
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1) \
        .when(F.col("role").startswith("a"), 2).otherwise(3)
    symbol = lambda fault: F.char(97 + 4 * role + fault)
    later = F.when(F.col("fault") == BLANK, BLANK).otherwise(REPEATED)
    first = F.when(F.coalesce(place > F.col("first"), F.lit(False)), later).otherwise(F.col("fault"))
    symbols = F.concat(symbol(first), F.repeat(symbol(later), F.col("copies") - 1))
    # A conversation of any length is sorted over all tasks and joined run by run, down to a letter a turn.
    order = ["conv_id", "turn", "role", "same"]
    runs = turns.select(*order, symbols.alias("symbols")).repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("at", F.monotonically_increasing_id())
    joined = lambda by: F.array_join(F.sort_array(F.collect_list(F.struct(by, "symbols")))["symbols"], "").alias("symbols")
    strings = runs.groupBy("conv_id", F.floor(F.col("at") / RUN).alias("run")).agg(joined("at")) \
        .groupBy("conv_id").agg(joined("run"))
    audits = map_texts(strings, "symbols", _solver,
                       "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    gaps = turns.groupBy(F.col("conv_id").alias("c")).agg(missing.alias("gaps"))
    return audits.join(gaps, F.col("conv_id").eqNullSafe(F.col("c"))) \
        .select("conv_id", "gaps", *[c for c in audits.columns if c != "conv_id"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, role, text) of each repaired turn, and (conv_id, None, None) before the first of a conversation."""
    conversation, audit, at, made, odd = None, "", 0, 0, 0

    def inserted():
        nonlocal at, made
        while audit[at:at + 1] == "I":
            yield conversation, ("user", "assistant")[(made - odd) % 2], ""
            at, made = at + 1, made + 1
    for batch in batches:
        for conv_id, letters, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            yield from inserted()
            if letters is not None:  # an audit comes before the turns of its conversation
                conversation, audit, at, made = conv_id, letters, 0, 0
                odd = (len(letters) - letters.count("D")) % 2  # only a system turn makes the number odd
                yield conversation, None, None
                continue
            if audit[at] != "D":
                yield conversation, role if audit[at] == "K" else ("user", "assistant")[(made - odd) % 2], text
                made += 1
            at += 1
    yield from inserted()


def _with_audits(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's audit and then its turns, in order, each conversation in one partition."""
    both = audits.select("conv_id", "audit").unionByName(_turns(conversations), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "same") \
        .select("conv_id", "audit", "role", "text")


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, turn, role, text), numbered from 0, by the audits of the same conversations.

    A conversation is read as a sorted stream, turn by turn, and never held as a whole.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, turn = [], 0, 0
        for conv_id, role, text in _repaired(batches):
            if role is None:
                turn = 0
                continue
            rows.append({"conv_id": conv_id, "turn": turn, "role": role, "text": text})
            size, turn = size + len(text) + 100, turn + 1
            if size > 1 << 23:
                yield pa.RecordBatch.from_pylist(rows, schema=batch_schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=batch_schema)
    schema = f"conv_id {kind}, turn long, role string, text string"
    batch_schema = _arrow(schema)
    return _with_audits(conversations, audits).mapInArrow(run, schema)


def repaired_digests(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of a repaired conversation's ``role:text`` lines.

    A digest has to pass through a conversation in order, so one task reads it, as a stream.
    """
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    batch_schema = _arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, digest, conversation, line = [], None, None, ""
        for conv_id, role, text in _repaired(batches):
            if role is None:
                if digest:
                    rows.append({"conv_id": conversation, "repaired_sha256": digest.hexdigest()})
                digest, conversation, line = sha256(), conv_id, ""
                if len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=batch_schema)
                    rows = []
            else:
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
        if digest:
            rows.append({"conv_id": conversation, "repaired_sha256": digest.hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, schema=batch_schema)
    return _with_audits(conversations, audits).mapInArrow(run, schema)


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(_parse_datatype_string(schema))
