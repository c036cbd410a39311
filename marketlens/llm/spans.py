"""Places in a text that match a pattern, found with built-in functions only.

A span is a struct of ``kind``, ``start`` and ``end`` (in code points, end exclusive) and ``value``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"

#: Spans that are gathered together before they join the rest.
GROUP = 256


@dataclass(frozen=True)
class Kind:
    """A pattern, text that every match contains (so most texts are skipped cheaply), and a test of matches.

    Where matches have no text in common, ``core`` is a simpler pattern that the same texts match.
    """

    name: str
    pattern: str
    hint: str = ""
    accept: Callable[[Column], Column] = lambda value: F.lit(True)
    core: str = ""


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` and functions inside it refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def pattern_spans(text: Column, name: str, pattern: Column) -> Column:
    """All leftmost non-overlapping matches in order.

    The texts between the matches, in turn with the matches themselves, give every position.  Spans
    are gathered in groups, since adding to an array copies it.
    """
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(F.lit(name).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["spans"], span.cast(SPAN)).alias("spans")))

    def group(state: Column, members: Column) -> Column:
        return F.aggregate(members, F.struct(state["at"].alias("at"), none.alias("spans")), step, lambda own: F.struct(
            own["at"].alias("at"), F.array_append(state["groups"], own["spans"]).alias("groups")))

    def spans(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(GROUP))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"))
        groups = F.transform(firsts, lambda first: F.slice(parts, first, GROUP))
        return F.flatten(F.aggregate(groups, empty, group, lambda state: state["groups"]))

    return bound(parts, spans)


def kind_spans(text: Column, kind: Kind) -> Column:
    """Accepted spans of one kind; an empty array for a null text."""
    likely = F.contains(text, F.lit(kind.hint)) if kind.hint else text.rlike(kind.core or kind.pattern)
    found = F.filter(pattern_spans(text, kind.name, F.lit(kind.pattern)), lambda span: kind.accept(span["value"]))
    return F.when(likely, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column, kinds: list[str], by_start: bool) -> Column:
    """Spans by start and then kind as listed, or by kind as listed and then start."""
    place = F.array(*[F.lit(k) for k in kinds])

    def key(span: Column) -> Column:
        kind = F.array_position(place, span["kind"]).cast("int")
        return F.struct(span["start"], kind) if by_start else F.struct(kind, span["start"])

    keyed = F.transform(spans, lambda s: F.struct(key(s).alias("key"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def replaced(text: Column, spans: Column, substitute: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced; of spans that overlap only the first (and longest) counts.

    Every group of spans works on its own section of the text, as looking up a place takes time in
    proportion to what lies before it.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"),
                                                                 substitute(s).alias("new"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def group(state: Column, members: Column) -> Column:
        def step(own: Column, s: Column, section: Column) -> Column:
            between = F.substring(section, own["at"] - state["at"] + 1, s["start"] - own["at"])
            return F.when(s["start"] < own["at"], own).otherwise(
                F.struct((-s["last"]).alias("at"), F.concat(own["parts"], F.array(between, s["new"])).alias("parts")))

        end = -F.array_min(F.transform(members, lambda s: s["last"]))
        first = F.struct(state["at"].alias("at"), F.array().cast("array<string>").alias("parts"))
        return bound(F.substring(text, state["at"] + 1, end - state["at"]), lambda section: F.aggregate(
            members, first, lambda own, s: step(own, s, section), lambda own: F.struct(
                own["at"].alias("at"), F.array_append(state["parts"], F.array_join(own["parts"], "")).alias("parts"))))

    def out(ordered: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(1), F.greatest(F.size(ordered), F.lit(1)), F.lit(GROUP)), lambda k: F.slice(ordered, k, GROUP))
        return F.aggregate(groups, start, group, lambda state: F.concat(
            F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))

    return F.when(F.size(spans) > 0, bound(ordered, out)).otherwise(text)
