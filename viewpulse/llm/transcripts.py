"""Recovery of chat turns from plain transcripts.

Lines of a transcript are seen as signs of a hidden speaker.  A hidden Markov
model has a state for the first line and one for further lines of each role;
a line shows a speaker marker (or none), whether a blank line came before, and
its shape.  Viterbi decoding finds the likeliest speakers of all lines at
once, so a missing or misleading marker is outvoted by what stands around it.
Turns are then written in one canonical chat format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # first lines of each role, then further lines
# Names that transcripts give to the speakers, by role.
MARKERS = {"system": ("system", "instructions", "context"), "user": ("user", "human", "customer", "question", "q", "me"),
           "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model")}
_KIND = {name: i for i, role in enumerate(ROLES) for name in MARKERS[role]}
_MARKER = re.compile(rf"\s*[#*>\[<(]*\s*({'|'.join(sorted(_KIND, key=len, reverse=True))})\s*[\])>*]*\s*[:\-]\s*\**\s*", re.IGNORECASE)
SIGNS = (len(ROLES) + 1, 2, 6)  # values of: marker, blank line before, shape


def read_lines(text: str | None) -> list[tuple[str, tuple[int, int, int]]]:
    """The lines that are not blank, without their markers, each with what it shows."""
    found, blank = [], True
    for line in (text or "").split("\n"):
        if not line.strip():
            blank = True
            continue
        marker = _MARKER.match(line)
        rest = line[marker.end():] if marker else line
        shape = 3 * rest.rstrip().endswith("?") + min(2, len(rest) // 80)
        found.append((rest, (_KIND[marker[1].lower()] if marker else len(ROLES), int(blank), shape)))
        blank = False
    return found


def fit_speakers(labelled: DataFrame, text_col: str = "text", roles_col: str = "line_roles") -> list[np.ndarray]:
    """Log probabilities of first states, changes of state and signs, counted over labelled transcripts.

    ``roles_col`` holds the state of each line that is not blank: the position
    of its role in ``ROLES``, plus three for lines that go on with a turn.
    Lines without a known role are null there and not counted.
    Only the counts reach the driver, at most a few hundred.  Each count
    starts at one, so nothing is impossible.
    """
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                last = STATES
                for (_, signs), state in zip(read_lines(text), states or ()):
                    if last is not None and state is not None:
                        rows.append((last, state, *signs))
                    last = state
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in (zip(*rows) if rows else [[]] * 5)],
                                             names=["last", "state", "marker", "blank", "shape"])

    schema = "last int, state int, marker int, blank int, shape int"
    counts = labelled.select(text_col, roles_col).mapInArrow(seen, schema).groupBy("last", "state", "marker", "blank", "shape").count()
    moves = np.ones((STATES + 1, STATES))
    signs = [np.ones((STATES, n)) for n in SIGNS]
    for last, state, *shown, n in counts.collect():
        moves[last, state] += n
        for table, value in zip(signs, shown):
            table[state, value] += n
    return [np.log(table / table.sum(axis=1, keepdims=True)) for table in (moves, *signs)]


def speakers(signs: list[tuple[int, int, int]], model: list[np.ndarray]) -> list[int]:
    """The likeliest state of each line (Viterbi)."""
    if not signs:
        return []
    moves, *tables = model
    shown = reduce(np.add, (table[:, [s[i] for s in signs]] for i, table in enumerate(tables))).T
    score, back = moves[STATES] + shown[0], []
    for row in shown[1:]:
        ways = score[:, None] + moves[:STATES]
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + row
    path = [int(score.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def to_turns(text: str | None, model: list[np.ndarray]) -> tuple[list[int], list[dict[str, str]]]:
    """The state of each line, and the turns: a first line, or a change of role, begins one."""
    lines = read_lines(text)
    states, turns = speakers([signs for _, signs in lines], model), []
    for (line, _), state in zip(lines, states):
        role = ROLES[state % len(ROLES)]
        if state < len(ROLES) or not turns or turns[-1]["role"] != role:
            turns.append({"role": role, "text": line})
        else:
            turns[-1]["text"] += "\n" + line
    return states, turns


def format_chats(transcripts: DataFrame, model: list[np.ndarray], text_col: str = "text") -> DataFrame:
    """``transcripts`` with ``line_states``, ``turns`` (role, text) and ``chat``, the turns in canonical form.

    Null and blank transcripts have no turns and an empty chat.  Text that
    looks like a turn boundary is broken up, so it can't forge one.
    """
    @F.arrow_udf("states array<int>, turns array<struct<role: string, text: string>>, chat string")
    def parse(column: pa.Array) -> pa.Array:
        rows = []
        for text in column.to_pylist():
            states, turns = to_turns(text, model)
            chat = "".join(f"<|im_start|>{t['role']}\n{t['text'].replace('<|', '< |')}<|im_end|>\n" for t in turns)
            rows.append({"states": states, "turns": turns, "chat": chat})
        turn = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(rows, pa.struct({"states": pa.list_(pa.int32()), "turns": pa.list_(turn), "chat": pa.string()}))

    return transcripts.withColumn("_parsed", parse(F.col(text_col).cast("string"))).withColumns(
        {"line_states": F.col("_parsed.states"), "turns": F.col("_parsed.turns"), "chat": F.col("_parsed.chat")}).drop("_parsed")
