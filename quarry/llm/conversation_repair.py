"""Repair of damaged conversations by the cheapest edits.

A conversation is in order if an optional system turn is followed by pairs of a user's and an
assistant's turn, none of them blank or said before. Turns can be kept, deleted, given another role or
inserted, each at a cost. Iterative-deepening A* finds the cheapest edits: a depth-first search tries
edits in the order of their letters within a bound on the cost, and the bound grows to the least
that could be enough until a path is accepted. So of several cheapest repairs, the one with the
smallest string of letters is taken.

Spark finds the faults, sorts the turns and applies the edits; the search itself only sees one letter
for each turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a turn that stays although it is cut off costs on top.
CUT_OFF = 3
#: Which role initials may follow which; "" is the start. A conversation may end at the start or after "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Turns that one search goes over, from the last turns to the first; so the work grows in proportion to the turns.
STRETCH = 32
#: A turn that has to go. Other turns are seen as s, u, a or o for any other role, in upper case if cut off.
MUST_GO = "x"


def least_cost(turn: str) -> int:
    """What a turn costs at least, wherever it stands."""
    return COST[DELETE] if turn == MUST_GO else CUT_OFF if turn.isupper() else 0


def choices(turns: str, place: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Edits possible before or at the turn at ``place``, after the initial ``last``, in the order of their letters.

    Each is given as its letter, its cost, how many turns it takes and the last initial after it.
    """
    here = turns[place:place + 1]
    if here:
        yield DELETE, COST[DELETE], 1, last
    free = FOLLOWS[last][-1]  # the role that a new or changed turn gets; never the system's
    yield INSERT, COST[INSERT], 0, free
    if here and here != MUST_GO:
        extra = CUT_OFF if here.isupper() else 0
        if here.lower() in FOLLOWS[last]:
            yield KEEP, COST[KEEP] + extra, 1, here.lower()
        yield REROLE, COST[REROLE] + extra, 1, free


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits, the smallest string of letters among equals."""
    end = len(turns)
    solved: dict[tuple[int, str], tuple[str, tuple[int, str] | None]] = {(end, ""): ("", None), (end, "a"): ("", None)}
    needed = dict.fromkeys(solved, 0)  # costs that are known to be needed from a state on, raised by failed searches
    floor = [0] * (end + 1)

    def search(place: int, last: str, budget: int) -> tuple[str, tuple[int, str]] | None:
        """The first edits within ``budget`` that lead to a solved state, and that state."""
        state = place, last
        if needed.get(state, floor[place]) > budget:
            return None
        if state in solved:
            return "", state
        least = []
        for edit, cost, taken, after in choices(turns, place, last):
            found = search(place + taken, after, budget - cost)
            if found:
                return edit + found[0], found[1]
            least.append(cost + needed.get((place + taken, after), floor[place + taken]))
        needed[state] = min(least)
        return None

    starts = [*range(end, 0, -STRETCH), 0]
    for start, stop in zip(starts, [end, *starts]):
        for place in range(stop - 1, start - 1, -1):
            floor[place] = floor[place + 1] + least_cost(turns[place])
        for last in FOLLOWS:
            while (start, last) not in solved:
                bound = needed.setdefault((start, last), floor[start])
                found = search(start, last, bound)
                if found:
                    solved[start, last] = found
        floor[start] = min(needed[start, last] for last in FOLLOWS)

    edits, state = [], (0, "")
    while state:
        part, state = solved[state]
        edits.append(part)
    return needed[0, ""], "".join(edits)


def applied(turns: str, edits: str) -> tuple[list[int], list[str | None]]:
    """For every turn after the edits, its place before (-1 if inserted) and its new role (None if unchanged)."""
    places, roles, place, last = [], [], 0, ""
    for edit in edits:
        if edit in (KEEP, REROLE, INSERT):
            last = turns[place].lower() if edit == KEEP else FOLLOWS[last][-1]
            places.append(-1 if edit == INSERT else place)
            roles.append(None if edit == KEEP else ROLES[last])
        place += edit != INSERT
    return places, roles


def repair_plan(turns: pd.Series) -> pd.DataFrame:
    """One plan per conversation; those that look alike are searched once."""
    plans = {}
    for seen in turns.unique():
        cost, edits = cheapest_edits(seen)
        plans[seen] = cost, edits, *applied(seen, edits)
    return pd.DataFrame([plans[seen] for seen in turns], columns=["cost", "audit", "places", "roles"])


def seen_turn(turn: Column) -> Column:
    """The letter that the search sees."""
    initial = F.when(turn["initial"].isin("s", "u", "a"), turn["initial"]).otherwise("o")
    return F.when(turn["fault"].isin("blank", "duplicate"), MUST_GO).when(turn["fault"] == "truncated", F.upper(initial)).otherwise(initial)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns for each ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    Turns are taken by ``turn`` (null first), then role and text. A null role or text counts as empty,
    an empty role as none that may stay, and a null ``conv_id`` as a conversation of its own. The first
    fault of a turn counts: ``blank`` (nothing but white space), ``duplicate`` (role and text seen
    earlier in the conversation), ``truncated`` (no full stop, exclamation or question mark at the end).

    Returns the number of turns with each fault, ``gaps`` (turn numbers missing between the first and the last),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost``, ``audit`` (letters of
    the edits: D, I, K, R) and ``repaired``, an array of ``(role, text)`` that is empty if nothing is
    left. Other columns are ignored. A conversation's texts meet in one row, as in its repaired form.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    said = F.rtrim("text", F.lit(BLANKS))
    # all steps below group by conversation at least, so the turns cross the network once
    again = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(said == "", "blank").when(again, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    marked = rows.repartition("conv_id").select("conv_id", F.struct(
        "turn", "role", "text", again.alias("again"), fault.alias("fault"), F.left("role", F.lit(1)).alias("initial")).alias("t"))
    taken = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("t"),
        *(F.count_if(F.col("t.fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        (F.max("t.turn").cast("long") - F.min("t.turn") + 1).alias("span"))
    numbers = F.array_distinct(F.filter("t.turn", lambda n: n.isNotNull()))
    plan = F.pandas_udf(repair_plan, "cost long, audit string, places array<int>, roles array<string>")
    pairs = F.zip_with("t.initial", F.slice("t.initial", 2, F.size("t")), lambda a, b: F.concat(a, b))  # null behind the last one
    found = taken.select(
        "conv_id", "t", "blank", "duplicate", "truncated",
        F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        plan(F.array_join(F.transform("t", seen_turn), "")).alias("plan"))
    repaired = F.zip_with("plan.places", "plan.roles", lambda place, role: F.struct(
        F.coalesce(role, F.get("t.role", place)).alias("role"), F.coalesce(F.get("t.text", place), F.lit("")).alias("text")))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit",
                        repaired.alias("repaired"))
