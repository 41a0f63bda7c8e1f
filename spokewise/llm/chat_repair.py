"""Chat transcripts repaired to legal turn orders at least cost, and rendered.

A legal conversation is an optional system message, then user and assistant messages in turn, with
the assistant's last. Where a transcript breaks this, each turn may be merged with the message before
it, given another role, or preceded by an empty message. Dynamic programming over the states of that
order finds the cheapest repair of the whole conversation.

Conversations are handled in parts of a thousand turn numbers. For a longer conversation, every part
first gives the least costs between its possible first and last states; chaining these small tables
settles where each part starts and ends, so no task ever holds a whole long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.sources.intermediate import stored

PART_TURNS = 1000
ROLES = ("system", "user", "assistant")
#: States are the role of the last message; START stands before the first.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
OTHER_NAMES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "developer": "system"}

MERGE, MERGE_OTHER_ROLE, RELABEL, NAME_UNKNOWN, INSERT = 1.0, 4.0, 3.0, 0.5, 2.5


def _steps(role: int) -> dict[tuple[int, int], tuple[float, str, int]]:
    """For a turn of a role (0: unknown), the cheapest way from each state to each: cost, action, inserted state."""
    best: dict[tuple[int, int], tuple[float, str, int]] = {}
    for before, after in product(range(4), (SYSTEM, USER, ASSISTANT)):
        name = 0.0 if after == role else RELABEL if role else NAME_UNKNOWN
        ways = []
        if after in NEXT[before]:
            ways.append((name, "relabel" if name else "keep", 0))
        ways += [(name + INSERT, "relabel" if name else "keep", x) for x in NEXT[before] if after in NEXT[x]]
        if before == after:
            ways.append((MERGE if after == role or not role else MERGE_OTHER_ROLE, "merge", 0))
        if ways:
            best[before, after] = min(ways)
    return best


STEPS = [_steps(role) for role in range(4)]
COSTS = np.array([[[steps.get((a, b), (np.inf,))[0] for b in range(4)] for a in range(4)] for steps in STEPS])
#: Cost of ending in each state; a last user message gets an empty reply.
ENDING = np.array([np.inf, 2 * INSERT, INSERT, 0.0])


def role_number(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = OTHER_NAMES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else 0


def part_costs(roles: list[int]) -> np.ndarray:
    """Least cost of a run of turns from each state to each."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role]).min(1)
    return total


def cheapest_path(tables: list[np.ndarray], start: int, end: int | None) -> list[int]:
    """States before, between and after steps with the given cost tables, at least total cost."""
    costs, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for table in tables:
        ways = costs[:, None] + table
        back.append(ways.argmin(0))
        costs = ways.min(0)
    path = [int((costs + ENDING).argmin()) if end is None else end]
    for previous in reversed(back):
        path.append(int(previous[path[-1]]))
    return path[::-1]


def render(turns: list[dict], start: int, end: int | None) -> dict:
    """Repair and render the turns of a part that starts and ends in the given states."""
    roles = [role_number(t["role"]) for t in turns]
    path = cheapest_path([COSTS[r] for r in roles], start, end)
    out, counts = [], {"keep": 0, "merge": 0, "relabel": 0, "insert": 0}
    cost = 0.0

    def message(state: int, text: str) -> None:
        out.append(("<|im_end|>\n" if state and (out or start) else "") + f"<|im_start|>{ROLES[state - 1]}\n{text}")

    for turn, role, before, after in zip(turns, roles, path[:-1], path[1:], strict=True):
        price, action, inserted = STEPS[role][before, after]
        cost += price
        counts[action] += 1
        text = (turn["text"] or "").replace("<|im_", "< |im_")  # a text can't open or close a message
        if action == "merge":
            out.append("\n\n" + text)
            continue
        if inserted:
            counts["insert"] += 1
            message(inserted, "")
        message(after, text)
    if end is None:
        cost += float(ENDING[path[-1]])
        for state in {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(path[-1], ()):
            counts["insert"] += 1
            message(state, "")
        out.append("<|im_end|>\n")
    return {"text": "".join(out), "cost": cost, **{f"n_{k}": n for k, n in counts.items()}}


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [part_costs([role_number(t["role"]) for t in turns]).ravel() for turns in batch["turns"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["conversation"], batch["part"], pa.array(costs, pa.list_(pa.float64()))], ["conversation", "part", "costs"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parts = row["parts"]
            path = cheapest_path([np.array(p["costs"]).reshape(4, 4) for p in parts], START, None)
            yield pa.RecordBatch.from_pydict({
                "conversation": [row["conversation"]] * len(parts),
                "part": pa.array([p["part"] for p in parts], pa.int64()),
                "begins": pa.array(path[:-1], pa.int32()),
                "ends": pa.array([*path[1:-1], None], pa.int32()),
            })


RESULT = "conv_id long, part long, text string, cost double, n_keep long, n_merge long, n_relabel long, n_insert long"


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": r["conv_id"], "part": r["part"]} | render(r["turns"], r["begins"] or START, r["ends"]) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("cost", pa.float64()),
            *((f"n_{x}", pa.int64()) for x in ("keep", "merge", "relabel", "insert")),
        ]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as ``conv_id, turn, role, text``.

    Returns a row for each thousand turn numbers of a conversation: ``conv_id, part, text`` (the parts'
    texts, joined in order, are the conversation), the ``cost`` of the repair and how many turns were
    kept, merged, relabelled and inserted. Turns follow their number, then role and text; turns
    without a number come last. Repeated rows count once. Unknown or missing roles get the cheapest
    one; a missing text is empty. A row without conv_id is a conversation of its own.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), "text").distinct()
    alone = F.concat(F.lit("row "), F.xxhash64("turn", "role", "text").cast("string"))
    turns = turns.withColumn("conversation", F.coalesce(F.col("conv_id").cast("string"), alone))
    turns = turns.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit((1 << 62) // PART_TURNS)))
    order = F.struct(F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"), "role", "text")
    parts = turns.groupBy("conversation", "part").agg(F.first("conv_id").alias("conv_id"), F.array_sort(F.collect_list(order)).alias("turns"))
    parts = stored(parts, "conversation-parts")
    long = parts.groupBy("conversation").count().where("count > 1").select("conversation")
    costs = parts.join(long, "conversation", "left_semi").select("conversation", "part", "turns").mapInArrow(
        _tables, "conversation string, part long, costs array<double>"
    )
    chained = costs.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    states = chained.mapInArrow(_chain, "conversation string, part long, begins int, ends int")
    return parts.join(states, ["conversation", "part"], "left").select("conv_id", "part", "turns", "begins", "ends").mapInArrow(_render, RESULT)
