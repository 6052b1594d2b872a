"""Places of pattern matches in texts, with built-in functions only.

Spark returns the matches of a pattern but not where they are.  The text between matches has a
known length too, so running sums over both give every place, in code points.  Every step takes time in proportion to
the number of matches, or nearly so, as one text may have very many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FOUND = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
#: characters in front of a match that are kept as its context
CONTEXT = 40
#: elements that one aggregation goes through
_GROUP = 64
_FAR = (1 << 31) - 1


def no_spans() -> Column:
    return F.array().cast(_FOUND)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_groups(values: Column, size: int = _GROUP) -> Column:
    """An array cut into arrays of ``size`` elements; an empty one gives a single empty group."""
    return bound(values, lambda every: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size(every) - 1, F.lit(0)) / size).cast("int")),
        lambda i: F.slice(every, i * size + 1, size),
    ))


def running(values: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, ``combine`` over ``start`` and all numbers before it.

    An aggregation copies its state at every step, so a long array is worked through in groups, whose results
    are then combined in the same way.
    """

    def step(state: Column, x: Column) -> Column:
        return F.struct(combine(state["at"], x).alias("at"), F.concat(state["seen"], F.array(state["at"])).alias("seen"))

    def pass_through(group: Column) -> Column:
        return F.aggregate(group, F.struct(F.lit(start).alias("at"), F.array().cast("array<int>").alias("seen")), step)

    def joined(groups: Column) -> Column:
        before = pass_through(F.transform(groups, lambda g: g["at"]))["seen"]
        return F.flatten(F.zip_with(groups, before, lambda g, b: F.transform(g["seen"], lambda x: combine(b, x))))

    return bound(F.transform(in_groups(values), pass_through), joined)


def find_spans(text: Column, kind: str, pattern: str, needs: str | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` in ``text``, in order.

    Each is a struct of ``kind``, ``start``, ``end`` (exclusive), ``value`` and ``before``, the
    context in front of it.  ``needs`` is a string without which a text can't match: texts that
    lack it are not searched.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda gap: F.struct(F.length(gap).alias("size"), F.right(gap, F.lit(CONTEXT)).alias("before")),
    )
    pairs = F.filter(
        F.zip_with(values, gaps, lambda value, gap: F.struct(value.alias("value"), F.length(value).alias("size"), gap.alias("gap"))),
        lambda p: p["value"].isNotNull(),  # the last gap has no match behind it
    )

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda p: p["gap"]["size"] + p["size"]), 0, lambda a, b: a + b)
        return F.zip_with(found, ends, lambda p, end: F.struct(
            F.lit(kind).alias("kind"), (end + p["gap"]["size"]).alias("start"), (end + p["gap"]["size"] + p["size"]).alias("end"),
            p["value"].alias("value"), p["gap"]["before"].alias("before"),
        ))

    present = text.rlike(pattern)
    if needs:
        present = F.contains(text, F.lit(needs)) & present
    return F.when(present, bound(pairs, placed)).otherwise(no_spans())


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, in their order.

    Both are sorted together by start.  A span is free if no other span that starts before it ends behind its start, and none
    that starts behind it does so before its end.
    """

    def chosen(mine: Column) -> Column:
        ordered = F.sort_array(F.concat(
            F.transform(mine, lambda s, i: F.struct(s["start"].alias("start"), s["end"].alias("end"), i.alias("place"))),
            F.transform(others, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(-1).alias("place"))),
        ))
        return bound(ordered, lambda every: bound(free_places(every), lambda free: F.transform(free, lambda i: F.get(mine, i))))

    def free_places(every: Column) -> Column:
        last_end = running(F.transform(every, lambda s: F.when(s["place"] < 0, s["end"]).otherwise(0)), 0, F.greatest)
        next_start = F.reverse(running(
            F.reverse(F.transform(every, lambda s: F.when(s["place"] < 0, s["start"]).otherwise(_FAR))), _FAR, F.least
        ))
        free = F.filter(
            F.arrays_zip(every.alias("span"), last_end.alias("last_end"), next_start.alias("next_start")),
            lambda x: (x["span"]["place"] >= 0) & (x["last_end"] <= x["span"]["start"]) & (x["next_start"] >= x["span"]["end"]),
        )
        return F.sort_array(F.transform(free, lambda x: x["span"]["place"]))

    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(bound(spans, chosen))
