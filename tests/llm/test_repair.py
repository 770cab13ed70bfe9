"""Conversation repairs against trying every edit. All turns are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.repair import cheapest_edits, repair_conversations

NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}


def tried(kinds):
    """The least (cost, edits) among all edits with at most three insertions in a row."""
    found = []

    def go(i, state, cost, edits, inserted):
        if found and cost > min(found)[0]:
            return
        if i == len(kinds) and state in "-a":
            found.append((cost, edits))
        for role in NEXT[state].replace("s", "") if inserted < 3 else "":
            go(i, role, cost + 3, edits + "I", inserted + 1)
        if i < len(kinds):
            go(i + 1, state, cost + 4, edits + "D", 0)
            if kinds[i] != "x":
                cost += 3 * kinds[i].isupper()
                if kinds[i].lower() in NEXT[state]:
                    go(i + 1, kinds[i].lower(), cost, edits + "K", 0)
                for role in NEXT[state].replace("s", ""):
                    go(i + 1, role, cost + 3, edits + "R", 0)

    go(0, "-", 0, "", 0)
    return min(found)


@settings(deadline=None, max_examples=150)
@given(st.text("suaoSUAOx", max_size=6))
def test_edits_are_the_cheapest(kinds):
    assert cheapest_edits(kinds) == tried(kinds)


def test_long_conversations_need_no_edits_when_sound():
    assert cheapest_edits("s" + "ua" * 5000) == (0, "K" * 10_001)


def test_odd_conversations(spark):
    turns = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", " \n"),
        (2, None, None, "Who speaks?"), (2, 0, "user", None), (2, 3, "assistant", "I am cut o"),
        (None, 7, "assistant", "Yes."),
    ]
    # The extra column carries a name that the operator uses itself.
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, turns string")
    others = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    rows = {r.conv_id: r for r in repair_conversations(df, others).collect()}
    assert len(rows) == 4
    assert tuple(rows[1])[1:8] == (2, 1, 1, 0, 1, 8, "KKDD")
    assert tuple(rows[2])[1:8] == (2, 1, 0, 1, 1, 10, "RDK")
    assert [tuple(t) for t in rows[2].repaired] == [("user", "Who speaks?"), ("assistant", "I am cut o")]
    assert (rows[None].audit, [tuple(t) for t in rows[None].repaired]) == ("IK", [("user", ""), ("assistant", "Yes.")])
    assert tuple(rows[9])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(df.limit(0)).count() == 0
