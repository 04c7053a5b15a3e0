import heapq
import random

from quarry.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string"


def cheapest_by_queue(turns):
    """All edits by rising cost, then by their letters, until the turns read (s?(ua)+)?."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, last = heapq.heappop(queue)
        if place == len(turns) and last in ("", "a"):
            return cost, edits
        if (place, last) in seen:
            continue
        seen.add((place, last))
        for role in "ua":
            if (last, role) in follows:
                heapq.heappush(queue, (cost + 3, edits + "I", place, role))
        if place < len(turns):
            here = turns[place]
            cut_off = 3 if here.isupper() else 0
            heapq.heappush(queue, (cost + 4, edits + "D", place + 1, last))
            if here != "x":
                if (last, here.lower()) in follows:
                    heapq.heappush(queue, (cost + cut_off, edits + "K", place + 1, here.lower()))
                for role in "ua":
                    if (last, role) in follows:
                        heapq.heappush(queue, (cost + 3 + cut_off, edits + "R", place + 1, role))


def test_search_finds_the_cheapest_edits_and_the_smallest_letters():
    rng = random.Random(3)
    short = ["".join(rng.choices("suaxoSUAO", k=rng.randrange(12))) for _ in range(3000)]
    long = ["".join(rng.choices("uauauauauasxoSUAO", k=rng.randrange(30, 150))) for _ in range(60)]
    for turns in short + long:
        assert cheapest_edits(turns) == cheapest_by_queue(turns), turns


def test_work_grows_with_the_number_of_turns():
    assert cheapest_edits("uua" * 20_000)[0] == 60_000


# The conversations below are made up for the tests.

def repaired(spark, rows):
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_faults_and_edits(spark):
    out = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 3, "user", "One?"), (2, 3, "user", "  \t"), (2, 4, "assistant", "Two, and then"),
        (3, 5, "assistant", "Yes."),
        (4, 0, "tool", "Result."), (4, 1, "assistant", "Fine. "),
        (None, None, "user", "A?"), (None, None, "assistant", None),
    ])
    def facts(r):
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired]

    assert facts(out[1]) == (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")])
    # the blank turn sorts before the repeated one
    assert facts(out[2]) == (2, 1, 1, 1, 2, 11, "KDDK", [("user", "One?"), ("assistant", "Two, and then")])
    assert facts(out[3]) == (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Yes.")])
    assert facts(out[4]) == (0, 0, 0, 0, 1, 3, "RK", [("user", "Result."), ("assistant", "Fine. ")])
    assert facts(out[None]) == (0, 1, 0, 0, 0, 7, "DKI", [("user", "A?"), ("assistant", "")])


def test_long_conversation_repeats_and_other_columns(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i}.", "x") for i in range(6000)]
    df = spark.createDataFrame(rows + rows[:1], SCHEMA + ", audit string")
    row = repair_conversations(df).first()
    assert (row.cost, row.duplicate, row.audit.count("D"), len(row.repaired)) == (4, 1, 1, 6000)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
