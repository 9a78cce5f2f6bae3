"""Turn chat records of many layouts into one training format.

Instruction sets, prompt and answer pairs, message lists and tables with one
turn per row all describe conversations. Which of these a record is follows
from the nested fields it fills: their paths are hashed to a fingerprint, and
each known fingerprint selects a declarative mapping to canonical turns, a
list of (role, text). Fields that no layout uses don't count, so extra columns
do no harm.

The format marks every turn: start mark, role, separator, text, end mark.
Control strings of common chat formats inside roles and texts are escaped by a
backslash, which reading back removes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings are broken after their first character.
CONTROL = r"([<\[])(?=\|[^|<>]{1,40}\|>|/?s>|</?SYS>>|/?INST\])"

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: the paths that identify it and the turns they hold.

    ``singles`` are pairs (role, path) and ``lists`` are (list, role field, text
    field), which follow them. A path may lead through structs. ``optional``
    singles may be missing. ``ignored`` paths may be there, but repeat what
    others hold. ``roles`` renames roles.
    """

    singles: tuple[tuple[str, str], ...] = ()
    lists: tuple[tuple[str, str, str], ...] = ()
    optional: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def paths(self) -> list[str]:
        inner = [f"{name}.{part}" for name, *parts in self.lists for part in parts]
        return sorted([path for _, path in self.singles] + inner)

    def shapes(self, there: Iterable[str]) -> list[list[str]]:
        """All sets of paths, out of those ``there``, that a record of this layout may fill."""
        may = [p for p in (*self.optional, *self.ignored) if p in there]
        must = [p for p in self.paths() if p not in self.optional]
        return [sorted([*must, *some]) for n in range(len(may) + 1) for some in combinations(may, n)]


SYSTEM = ("system", "system")
LAYOUTS = (
    Layout(singles=(SYSTEM,), lists=(("messages", "role", "content"),), optional=("system",), ignored=("prompt",)),
    Layout(lists=(("turns", "role", "text"),)),
    Layout(singles=(SYSTEM,), lists=(("conversations", "from", "value"),), optional=("system",),
           roles={"human": "user", "gpt": "assistant", "bot": "assistant"}),
    Layout(singles=(SYSTEM, ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(singles=(SYSTEM, ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout(singles=(SYSTEM, ("user", "question"), ("assistant", "answer")), optional=("system",)),
    Layout(singles=(SYSTEM, ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout(singles=(SYSTEM, ("user", "instruction"), ("user", "context"), ("assistant", "response")),
           optional=("system", "context")),
)


def field_paths(schema: T.StructType) -> dict[str, str]:
    """Paths of all leaf fields, through structs and lists of structs.

    Each comes with the path of the outermost list that holds it, or its own.
    Fields with a dot in their name can't be told from paths and are left out.
    """
    found = {}
    for f in schema.fields:
        many = isinstance(f.dataType, T.ArrayType)
        inner = f.dataType.elementType if many else f.dataType
        if "." in f.name:
            continue
        if isinstance(inner, T.StructType):
            found |= {f"{f.name}.{p}": f.name if many else f"{f.name}.{holder}" for p, holder in field_paths(inner).items()}
        else:
            found[f.name] = f.name
    return found


def fingerprint(paths: Column) -> Column:
    """Hash of a sorted list of field paths."""
    return F.xxhash64(F.array_join(paths, "\n"))


def _filled(paths: dict[str, str]) -> Column:
    """The sorted ``paths`` that a record fills: values that aren't null, and fields of lists that aren't empty."""
    filled = [F.when(F.size(holder) > 0 if holder != path else F.col(path).isNotNull(), F.lit(path))
              for path, holder in sorted(paths.items())]
    return F.filter(F.array(*filled).cast("array<string>"), lambda p: p.isNotNull())


def _turns(layout: Layout, there: Iterable[str]) -> Column:
    def role(r: Column) -> Column:
        for name, canonical in layout.roles.items():
            r = F.when(F.lower(r) == name, F.lit(canonical)).otherwise(r)
        return F.coalesce(r, F.lit(""))
    singles = [F.when(F.col(path).isNotNull(), F.struct(F.lit(who).alias("role"), F.col(path).cast("string").alias("text")))
               for who, path in layout.singles if path in there]
    parts = [F.filter(F.array(*singles), lambda t: t.isNotNull())] if singles else []
    for name, who, what in layout.lists:
        parts.append(F.transform(F.col(name), lambda m: F.struct(
            role(m[who].cast("string")).alias("role"),
            F.coalesce(m[what].cast("string"), F.lit("")).alias("text"))))
    return F.concat(*parts).cast(TURNS)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns``, a list of (role, text), and ``layout``, the fingerprint.

    Records of several layouts may share a table: each row's fingerprint is
    taken of the known fields that it fills. Null texts and roles in lists are
    empty. A row that no layout fits, or an empty list, has null turns;
    ``unread_records`` counts these. Existing columns ``turns`` and ``layout``
    are replaced.
    """
    there = field_paths(records.schema)
    known = {p for layout in layouts for p in (*layout.paths(), *layout.ignored)}
    key = fingerprint(_filled({p: holder for p, holder in there.items() if p in known}))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        shapes = [s for s in layout.shapes(there) if set(s) <= there.keys()]
        if shapes:
            fits = reduce(or_, [key == fingerprint(F.array(*map(F.lit, shape))) for shape in shapes])
            turns = F.when(fits, _turns(layout, there)).otherwise(turns)
    return records.withColumns({"turns": turns, "layout": key})


def unread_records(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """How many ``records`` fit no layout, for each set of ``fields`` that such records fill."""
    fields = _filled(field_paths(records.schema))
    marked = canonical_turns(records.withColumn("fields", fields), layouts)
    return marked.where("turns is null").groupBy("fields").agg(F.count("*").alias("records"))


def gather_turns(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One record per conversation from a table with one turn per row.

    ``rows`` has ``key``, ``turn``, ``role`` and ``text``. Turns are ordered by
    number; rows without one come first, and rows that share one by role and
    text. Repeated rows stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)),
                          lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(key).agg(ordered.alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_chats(records: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add ``segments`` and ``formatted`` to records in any known layout.

    ``segments`` is a list of (text, loss): joined, the texts are
    ``formatted``; loss marks what a model should learn to write, which is the
    text of turns whose role is in ``learned``. Rows without turns get nulls.
    """
    def segments(t: Column) -> Column:
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
                       part(escape(t["text"]), t["role"].isin(*learned)),
                       part(F.lit(END + "\n"), F.lit(False)))
    chats = canonical_turns(records).withColumn("segments", F.flatten(F.transform("turns", segments)))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted chat holds, as they were before formatting."""
    marked = F.filter(F.split(formatted, r"\Q" + START + r"\E"), lambda m, i: i > 0)
    def turn(m: Column) -> Column:
        role = F.substring_index(m, SEPARATOR, 1)
        text = F.substring_index(F.substring_index(m, SEPARATOR, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(marked, turn)


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
