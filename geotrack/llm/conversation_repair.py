"""Repair of conversations: the cheapest edits that bring the turns of each one into order.

A sound conversation is empty, or has user and assistant turns that alternate and end with the assistant, after at most
one system turn. Blank and repeated turns must go; cut-off ones may stay at a price. The edits are Delete, Insert (an
empty user or assistant turn), Keep and Rerole (to user or assistant); a conversation's audit is the initials of its
edits in order.

Roles form four states (``AFTER``). A cost table backwards over turns and states gives the cheapest way from each node.
Where several edits are cheapest, the audit that comes first in ASCII is taken: nodes are ranked by the first 1, 2, 4, ...
letters of their audits, each rank made from two ranks of half the length, one of them at the end of a pointer that is
doubled with it. Ranks select the edit at every node, and the doubled pointers give all steps of the way at once.

Long conversations are cut into blocks of ``BLOCK`` turns, which are solved apart and joined by the cost from each state
to each, so no task holds a whole conversation. Turns are taken in the order of their number (null first), then role and
text. Null roles and texts count as empty. A conversation without turns gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrack.llm.ordering import numbered
from geotrack.llm.storage import stored
from geotrack.llm.texts import SPACE_CLASS

BLOCK = 4096
CELLS_AT_ONCE = 1 << 16
DELETE, INSERT, KEEP, REROLE, CUT_OFF = 2, 5, 0, 1, 5
NEVER = 1 << 40
LETTERS = "DIKR"
ROLES = "sua"
# states: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn; 4 is no state
AFTER = np.array([[1, 4, 4, 4], [2, 2, 4, 2], [4, 4, 3, 4], [4, 4, 4, 4]])  # by role (system, user, assistant, other) and state
FITTING = np.array([2, 2, 3, 2])  # the state after the one role that an inserted or changed turn can take
FINISHED = [0, NEVER, NEVER, 0]  # cost of ending in each state
PADDING = 12
FAULTS = ("blank", "duplicate", "truncated")


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    for _ in range(2):  # no way needs more than two inserted turns in a row
        costs = np.minimum(costs, INSERT + costs[..., FITTING])
    return costs


def _edits(turns: np.ndarray, here: np.ndarray | None, later: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of each edit, in the order of ``LETTERS``, and the state it leads to, for every turn and state."""
    role, fault = np.divmod(turns % PADDING, 3)
    staying = np.array([0, CUT_OFF, NEVER])[fault][..., None]
    kept = AFTER[role]
    reach = np.concatenate([later, np.full((*later.shape[:-1], 1), NEVER)], axis=-1)
    inserted = np.full(later.shape, NEVER) if here is None else INSERT + here[..., FITTING]
    costs = [DELETE + later, inserted, KEEP + staying + np.take_along_axis(reach, kept, -1), REROLE + staying + later[..., FITTING]]
    fitting = np.broadcast_to(FITTING, later.shape)
    return np.stack(costs, -1), np.stack([np.broadcast_to(np.arange(4), later.shape), fitting, kept, fitting], -1)


def cost_table(turns: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from before every turn, and from the end, in each state; ``ends`` is the cost of ending in each."""
    costs = np.empty((len(turns), turns.shape[1] + 1, 4), np.int64)
    costs[:, -1] = _with_inserts(ends)
    for i in range(turns.shape[1] - 1, -1, -1):
        later = costs[:, i + 1]
        found = _with_inserts(_edits(turns[:, i], None, later)[0].min(axis=-1))
        costs[:, i] = np.where(turns[:, i, None] == PADDING, later, found)
    return costs


@dataclass
class Ways:
    """The least audit from every node of some blocks of turns: letter and next node, with doubled pointers."""

    letters: np.ndarray
    pointers: list[np.ndarray]
    steps: np.ndarray
    width: int

    @classmethod
    def find(cls, turns: np.ndarray, ends: np.ndarray) -> Ways:
        costs = cost_table(turns, ends)
        n, width, _ = costs.shape
        later = np.concatenate([costs[:, 1:], np.full((n, 1, 4), NEVER)], axis=1)
        past = np.concatenate([turns, np.full((n, 1), PADDING)], axis=1)
        price, state = _edits(past, costs, later)
        best = price == costs[..., None]
        stops = np.zeros((n, width, 4), bool)
        stops[:, -1] = ends == costs[:, -1]
        goal = n * width * 4
        rows = np.arange(n * width).reshape(n, width, 1, 1)
        heads = np.where(best, (rows + np.array([1, 0, 1, 1])) * 4 + state, goal).reshape(-1, 4)
        best = best.reshape(-1, 4)
        open_ = np.append(best.any(axis=1) & ~stops.reshape(-1), False)

        def chosen(ranks: np.ndarray) -> np.ndarray:
            order = np.where(best, np.arange(4) * (ranks.max() + 1) + ranks[heads], NEVER)
            return np.append(order.argmin(axis=1), 0)

        def follow(letter: np.ndarray) -> np.ndarray:
            return np.where(open_, np.append(heads, [[goal] * 4], axis=0)[np.arange(goal + 1), letter], goal)

        letter = chosen(np.zeros(goal + 1, np.int64))
        ranks, pointer = np.where(open_, letter + 1, 0), follow(letter)
        for _ in range((2 * width).bit_length()):
            ranks = np.unique(ranks * (ranks.max() + 1) + ranks[pointer], return_inverse=True)[1]
            pointer = pointer[pointer]
        letter = chosen(ranks)
        pointers, steps = [follow(letter)], open_.astype(np.int64)
        for _ in range((2 * width).bit_length()):
            steps = steps + steps[pointers[-1]]
            pointers.append(pointers[-1][pointers[-1]])
        return cls(letter, pointers, steps, width)

    def walk(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of steps from each of the given nodes, and the nodes on all these ways."""
        steps = self.steps[starts]
        place = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
        node = np.repeat(starts, steps)
        for k, pointer in enumerate(self.pointers):
            node = np.where(place >> k & 1, pointer[node], node)
        return steps, node


def _groups(codes: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of similar length: their rows, their turns behind padding up to the longest, and the length of the padding."""
    sizes = codes.str.len().to_numpy()
    order = np.argsort(sizes, kind="stable")
    while len(order):
        cells = np.arange(1, len(order) + 1) * sizes[order]
        some = max(1, int(np.searchsorted(cells, CELLS_AT_ONCE, "right")))
        part, order = order[:some], order[some:]
        width = sizes[part[-1]]
        turns = "".join(codes.iloc[part].str.rjust(width, chr(65 + PADDING))).encode()
        yield part, np.frombuffer(turns, np.uint8).reshape(len(part), width).astype(np.int64) - 65, width - sizes[part]


def _rows_of(column: pd.Series, part: np.ndarray) -> np.ndarray:
    return np.array([column.iloc[i] for i in part], np.int64)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _crossing_costs(codes: pd.Series) -> pd.Series:
    """Least cost of a block from each state to each state."""
    out = np.empty(len(codes), object)
    for part, turns, _ in _groups(codes):
        ends = np.where(np.eye(4, dtype=bool), 0, NEVER)
        tables = np.stack([cost_table(turns, np.tile(end, (len(turns), 1)))[:, 0] for end in ends], axis=-1)
        for i, table in zip(part, tables):
            out[i] = table.tolist()
    return pd.Series(out)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _exits(codes: pd.Series, ends: pd.Series) -> pd.Series:
    """The state in which a block ends, by the one in which it starts."""
    out = np.empty(len(codes), object)
    for part, turns, padding in _groups(codes):
        ways = Ways.find(turns, _rows_of(ends, part))
        last = (np.arange(len(turns)) * ways.width + padding)[:, None] * 4 + np.arange(4)
        for pointer in reversed(ways.pointers):
            last = np.where(pointer[last] < len(turns) * ways.width * 4, pointer[last], last)
        for i, states in zip(part, (last % 4).tolist()):
            out[i] = states
    return pd.Series(out)


PLAN = T.StructType().add("cost", "long").add("audit", "string").add("turns", T.ArrayType(T.IntegerType())).add("roles", "string")


@F.pandas_udf(PLAN)
def _plans(codes: pd.Series, ends: pd.Series, start: pd.Series) -> pd.DataFrame:
    """Cost and audit of each block, and for each turn that comes out its place (null: inserted) and role (k: as it was)."""
    out = np.empty((len(codes), 4), object)
    for part, turns, padding in _groups(codes):
        ways = Ways.find(turns, _rows_of(ends, part))
        steps, node = ways.walk((np.arange(len(turns)) * ways.width + padding) * 4 + start.iloc[part].to_numpy())
        letter = ways.letters[node]
        block, place = np.divmod(node // 4, ways.width)
        cut_off = turns[block, np.minimum(place, ways.width - 2)] % 3 == 1
        price = np.array([DELETE, INSERT, KEEP, REROLE])[letter] + CUT_OFF * ((letter > 1) & cut_off)
        cost = np.bincount(block, price, len(turns)).astype(int)
        audit = np.frombuffer(LETTERS.encode(), np.uint8)[letter].tobytes().decode()
        stays = letter != 0
        roles = np.where(letter == 2, ord("k"), np.where(FITTING[node % 4] == 2, ord("u"), ord("a")))[stays]
        roles = roles.astype(np.uint8).tobytes().decode()
        places = [None if t < 0 else t for t in np.where(letter == 1, -1, place - padding[block])[stays].tolist()]
        steps, lines = np.cumsum(steps), np.cumsum(np.bincount(block[stays], minlength=len(turns)))
        for i, c, a, b, x, y in zip(part, cost, [0, *steps], steps, [0, *lines], lines):
            out[i] = c, audit[a:b], places[x:y], roles[x:y]
    return pd.DataFrame(out, columns=PLAN.names)


def _ends(blocks: pd.DataFrame) -> pd.DataFrame:
    """For the blocks of one conversation, the cost of what follows each, by the state in which it ends."""
    blocks, ends, out = blocks.sort_values("block", ascending=False), np.array(FINISHED), []
    for costs in blocks["costs"]:
        out.append(ends.tolist())
        ends = (np.stack(costs) + ends).min(axis=1)
    return blocks.assign(ends=out)[["conversation", "block", "codes", "ends"]]


def _states(blocks: pd.DataFrame) -> pd.DataFrame:
    """For the blocks of one conversation, the state in which each starts."""
    blocks, state, out = blocks.sort_values("block"), 0, []
    for exits in blocks["exits"]:
        out.append(state)
        state = int(exits[state])
    return blocks.assign(start=out)[["conversation", "block", "codes", "ends", "start"]]


def _solve(blocks: DataFrame) -> DataFrame:
    """Plans of all blocks; only conversations of several blocks need their ends and states joined up first."""
    kind = blocks.schema["conversation"].dataType.simpleString()
    row = f"conversation {kind}, block long, codes string, ends array<long>"
    finished = F.array(*[F.lit(c).cast("long") for c in FINISHED])
    short = blocks.filter("n_blocks = 1").select("conversation", "block", "codes", finished.alias("ends"), F.lit(0).alias("start"))
    long = blocks.filter("n_blocks > 1").select("conversation", "block", "codes", _crossing_costs("codes").alias("costs"))
    long = long.groupBy("conversation").applyInPandas(_ends, row)
    long = long.withColumn("exits", _exits("codes", "ends")).groupBy("conversation").applyInPandas(_states, f"{row}, start int")
    return short.union(long).select("conversation", "block", _plans("codes", "ends", "start").alias("plan")).select(
        "conversation", "block", "plan.*")


@dataclass(frozen=True)
class Repair:
    """``conversations`` has a row for each: ``conversation``, ``gaps`` (turn numbers missing between the first and the last),
    the number of turns by first fault, ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``.
    ``turns`` has the repaired turns: ``conversation``, ``block`` and ``line`` (their order), ``role`` and ``text``.
    """

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> Repair:
    """Find the faults of all conversations and the cheapest edits that mend them."""
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = stored(numbered(rows, "conversation", "turn", "role", "text"), "conversation-turns")
    first = rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    first = first.select(F.col("conversation").alias("_conversation"), F.col("position").alias("_position"))
    same = rows["conversation"].eqNullSafe(first["_conversation"]) & (rows["position"] == first["_position"])
    fault = F.when(F.regexp_replace("text", SPACE_CLASS, "") == "", "blank").when(F.col("_position").isNull(), "duplicate").when(
        ~F.col("text").rlike(rf"[.!?]{SPACE_CLASS}*\z"), "truncated")
    faults = stored(rows.join(first, same, "left").select("conversation", "turn", "role", "position", fault.alias("fault")),
                    "conversation-faults")
    initial = F.instr(F.lit(ROLES), F.rpad(F.substring("role", 1, 1), 1, " "))
    code = F.char(65 + 3 * F.when(initial == 0, len(ROLES)).otherwise(initial - 1)
                  + F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0))
    ordered = F.sort_array(F.collect_list(F.struct("position", code.alias("code"))))["code"]
    of_conversation = Window.partitionBy("conversation")
    following = F.coalesce(F.lead(F.substring("codes", 1, 1)).over(of_conversation.orderBy("block")), F.lit(""))
    initials = F.translate(F.concat("codes", "following"), "ABCDEFGHIJKL", "sssuuuaaaxxx")
    blocks = faults.groupBy("conversation", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.array_join(ordered, "").alias("codes"))
    blocks = stored(blocks.withColumn("n_blocks", F.count("*").over(of_conversation)).withColumn("following", following),
                    "conversation-blocks")
    plans = stored(_solve(blocks), "conversation-plans")
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = [faults.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS])]
    found.append(blocks.groupBy("conversation").agg(F.sum(illegal).cast("long").alias("illegal")))
    audits = F.array_join(F.sort_array(F.collect_list(F.struct("block", "audit")))["audit"], "")
    found.append(plans.groupBy("conversation").agg(F.sum("cost").alias("cost"), audits.alias("audit")))
    summary = found[0]
    for more in found[1:]:
        other = more.withColumnRenamed("conversation", "_conversation")
        summary = summary.join(other, summary["conversation"].eqNullSafe(other["_conversation"])).drop("_conversation")

    lines = plans.select("conversation", "block", "roles", F.posexplode("turns").alias("line", "place"))
    lines = lines.select(F.col("conversation").alias("_conversation"), "block", "line", F.substring("roles", F.col("line") + 1, F.lit(1)).alias("new"),
                         (F.col("block") * BLOCK + F.col("place")).alias("_position"))
    same = lines["_conversation"].eqNullSafe(rows["conversation"]) & (lines["_position"] == rows["position"])
    new_role = F.when(F.col("new") == "k", F.col("role")).when(F.col("new") == "u", "user").otherwise("assistant")
    repaired = lines.join(rows, same, "left").select(F.col("_conversation").alias("conversation"), "block", "line",
                                                     new_role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(summary, repaired)
