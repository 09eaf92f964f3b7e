"""Chat formatting with spans found by incremental rendering.

A template is any function from a list of turns to text.  It is called on successive
prefixes of a conversation; what a longer prefix adds to the output is that
turn's piece, and rendering the turn once with an empty text shows where its text stands in the piece.
A template that changes what it wrote for earlier turns is noticed, because the
new output no longer starts with the old one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT = 16  # turns rendered before a new one, at least, by templates that only append
Turn = tuple[str, str]  # role, text
Template = Callable[[Sequence[Turn]], str]

_ESCAPES = str.maketrans({c: "\\" + c for c in "\\[]<>"})
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_BODY = r"((?:[^\\\[\]<>]+|\\.)*+)"
_TURN = re.compile(rf"\[INST\]{_BODY}\[/INST\]|<s>{_BODY}</s>|\[ROLE {_BODY}\]{_BODY}\[/ROLE\]", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every character that could begin or end a control string."""
    return text.translate(_ESCAPES)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """User turns as ``[INST]...[/INST]``, assistant turns as ``<s>...</s>``, others with their role."""
    parts = []
    for role, text in turns:
        if role == "user":
            parts += "[INST]", escape(text), "[/INST]"
        elif role == "assistant":
            parts += "<s>", escape(text), "</s>"
        else:
            parts += "[ROLE ", escape(role), "]", escape(text), "[/ROLE]"
    return "".join(parts)


def read_turns(formatted: str) -> Iterator[Turn]:
    """The turns in a text written by ``instruction_template``; raises ValueError for any other text."""
    at = 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        user, assistant, role, text = found.groups()
        if user is not None:
            yield "user", unescape(user)
        elif assistant is not None:
            yield "assistant", unescape(assistant)
        else:
            yield unescape(role), unescape(text)
        at = found.end()


def _common(a: str, b: str, known: int = 0) -> int:
    """Length of the common prefix, at least ``known``."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


_PROBES = "\ue000\ue001"  # characters for private use, which no template writes itself


class SpanFinder:
    """Renders one conversation turn by turn.

    Each turn is rendered after all turns before it.  For a template declared ``append_only``, whose pieces depend
    on no more than ``CONTEXT`` turns before, only so many are rendered again, which bounds the work per turn of
    very long conversations; ``finish`` then compares the joined pieces with one rendering of the whole.
    """

    def __init__(self, template: Template, append_only: bool = False):
        self.template, self.append_only = template, append_only
        self.turns: list[Turn] = []
        self.output = ""
        self.every: list[Turn] = []  # all turns, if append_only
        self.joined = hashlib.sha256()

    def add(self, role: str, text: str) -> tuple[str, int, int, int]:
        """``(piece, start, end, replaced)``: what the turn adds, where its text stands in
        that, and how many characters at the end of the earlier output it replaces."""
        full = self.template([*self.turns, (role, text)])
        # The same turn with one character that differs from the text's first shows where the text begins and what follows it.
        probe = self.template([*self.turns, (role, _PROBES[text.startswith(_PROBES[0])])])
        kept = len(self.output) if full.startswith(self.output) else _common(full, self.output)
        start = _common(full, probe, kept if probe.startswith(full[:kept]) else 0)
        piece, replaced = full[kept:], len(self.output) - kept
        end = len(full) - max(len(probe) - start - 1, 0)
        self.turns.append((role, text))
        self.output = full
        if self.append_only:
            if replaced:
                raise ValueError("a template declared append-only changed earlier output")
            self.every.append((role, text))
            self.joined.update(piece.encode("utf-8", "surrogatepass"))
            if len(self.turns) > 2 * CONTEXT:
                self.turns = self.turns[-CONTEXT:]
                self.output = self.template(self.turns)
        return piece, max(start - kept, 0), max(end - kept, 0), replaced

    def finish(self) -> None:
        """Raises ValueError if the pieces of a template declared append-only are not its output."""
        if self.every and hashlib.sha256(self.template(self.every).encode("utf-8", "surrogatepass")).digest() != self.joined.digest():
            raise ValueError("a template declared append-only depends on turns further back")


def format_conversations(rows: DataFrame, template: Template = instruction_template, append_only: bool = False) -> DataFrame:
    """One row per turn, each conversation's turns in order within one partition.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The formatted conversation is its ``piece``
    values in order, each after taking ``replaced`` characters off the end of what stood before
    (more than 0 only if the template rewrites history).  ``text_start`` and
    ``text_end`` are the turn's text within the piece; ``loss`` marks assistant turns, whose text is trained on.  Null texts
    and roles count as empty; turns with equal numbers follow in order of role and text.
    ``append_only`` declares that the template only ever adds to its output (see ``SpanFinder``), which is checked.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "position", "piece", "text_start", "text_end", "loss", "replaced"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, finder, position = object(), SpanFinder(template, append_only), 0
        for batch in batches:
            found = []
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation != current:
                    finder.finish()
                    current, finder, position = conversation, SpanFinder(template, append_only), 0
                piece, start, end, replaced = finder.add(role, text)
                found.append((position, piece, start, end, role == "assistant", replaced))
                position += 1
            columns = zip(*found) if found else [[]] * 6
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names)
        finder.finish()

    filled = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run,
        f"conv_id {id_type}, position bigint, piece string, text_start bigint, text_end bigint, loss boolean, replaced bigint",
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from ``format_conversations`` with ``instruction_template``.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and ``loss_sha256``
    all text under the loss mask, unescaped; ``formatted_chars`` the whole output.  Hashes are fed turn by turn.
    """
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row():
            turns, all_text, loss_chars, loss, chars = state
            return current, turns, all_text.hexdigest(), loss_chars, loss.hexdigest(), chars

        def packed(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done), [kind, *types])), names)

        for batch in batches:
            done = []
            for conversation, piece, start, end, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conversation != current:
                    if state is not None:
                        done.append(row())
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(piece):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                if loss:
                    trained = unescape(piece[start:end])
                    state[2] += len(trained)
                    state[3].update(trained.encode())
                state[4] += len(piece)
            kind = batch.column(0).type
            if done:
                yield packed(done, kind)
        if state is not None:
            yield packed([row()], kind)

    return formatted.select("conv_id", "piece", "text_start", "text_end", "loss").mapInArrow(
        run,
        f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
