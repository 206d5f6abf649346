"""Repaired conversations: edits worked out by hand, and cheapest ones by trying all."""

import hashlib
import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm import conversations
from ratebook.llm.conversations import cheapest_edits, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tried(codes):
    """The best of all edits with up to two insertions before each turn and after the last."""
    best = None
    choices = [("", "I", "II")] * (len(codes) + 1)
    for inserted in itertools.product(*choices):
        for kept in itertools.product("DKR", repeat=len(codes)):
            cost, roles = 0, [""]
            for code, edit, extra in zip([*codes, None], [*kept, None], inserted):
                cost += 5 * len(extra)
                roles = [role + "".join(new) for role in roles
                         for new in itertools.product("ua", repeat=len(extra))]
                if edit == "D":
                    cost += 2
                elif edit:
                    cost += (5 if code & conversations.TRUNCATED else 0) + (edit == "R")
                    if code & conversations.MUST_GO:
                        cost += 1000
                    own = "xsua"[code & 3]
                    roles = [role + new for role in roles for new in (own if edit == "K" else "ua")]
            if any(re.fullmatch("(s?(ua)+)?", role) for role in roles):
                names = "".join(a + (b or "") for a, b in zip(inserted, [*kept, None]))
                best = min(best or (cost, names), (cost, names))
    return best


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=3))
def test_cheapest_edits(codes):
    assert cheapest_edits(bytes(codes)) == tried(codes)


def test_faults_and_edits(spark):
    """Made-up turns: each fault, nulls, repeats, other columns, a conversation without turns."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi!"), (2, 0, "user", "Hi!"), (2, 3, "assistant", "Hello."),
        (3, 0, "user", "Hi!"), (3, 1, "user", "Yes."), (3, 2, "tool", " \t"),
        (4, None, None, None),
        (5, 0, "user", "Hi!"), (5, 1, "assistant", "I was cut o"),
    ]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  SCHEMA + ", found string, same int")
    every = spark.createDataFrame([(i,) for i in range(1, 7)], "conv_id long")
    found = {row[0]: tuple(row)[1:] for row in repaired_conversations(turns, every).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 0, 1, 0, 1, 2, "KDK", sha("user:Hi!\nassistant:Hello.")),
        3: (0, 1, 0, 0, 2, 3, "KRD", sha("user:Hi!\nassistant:Yes.")),
        4: (0, 1, 0, 0, 0, 2, "D", sha("")),
        5: (0, 0, 0, 1, 0, 4, "DD", sha("")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_long_conversation(spark):
    """20,000 turns whose roles are all the user's."""
    turns = spark.range(20000).selectExpr("1L as conv_id", "id as turn", "'user' as role",
                                          "concat('turn ', id, '.') as text")
    row = repaired_conversations(turns).first()
    assert (row["cost"], row["audit"]) == (10000, "KR" * 10000)


def test_empty_table(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
