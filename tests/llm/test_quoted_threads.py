"""Threads rebuilt from made-up mails."""

from behavio.llm import quoted_threads

MAILS = [
    (1, "Hello all,\n\nwho knows  Spark?"),
    (2, "> Hello all,\n>\n> who knows Spark?\n\nI do."),
    (3, ">> hello ALL,\n>> who knows spark?\n> I do.\nGreat!\n"),
    (4, "> > Great!\n> not archived\nMe too"),
    (5, "Hello all,\nwho knows Spark?"),
    (6, ">Hello all,\n>who knows Spark?\nNot me > you"),
    (7, "> Me too\nFirst part\n> Great!\nSecond part"),
    (8, "> Second part\nEnd"),
    (9, None), (10, " \n"), (11, "> nobody wrote this\nNew"), (12, "Same"), (13, "> Same\nSame"), (14, "> Same\nlast"), (None, "> Same\nno id"), (12, "Same"),
]
WANT = {1: (1, 0, None, "Hello all,\nwho knows  Spark?"), 2: (1, 1, 1, "I do."), 3: (1, 2, 2, "Great!"), 4: (1, 3, 3, "Me too"), 5: (5, 0, None, "Hello all,\nwho knows Spark?"),
        6: (5, 1, 5, "Not me > you"), 7: (1, 4, 4, "First part\nSecond part"), 8: (1, 5, 7, "End"), 9: (9, 0, None, ""), 10: (10, 0, None, ""), 11: (11, 0, None, "New"),
        12: (12, 0, None, "Same"), 13: (12, 1, 12, "Same"), 14: (12, 2, 13, "last"), None: (None, 0, None, "no id")}


def test_threads(spark):
    mails = spark.createDataFrame([(i, t, "x", 9) for i, t in MAILS], "message_id long, text string, body string, level int")
    got = quoted_threads.conversations(mails).collect()
    assert len(got) == len(MAILS)
    for r in got:
        assert (r.conversation_id, r.depth, r.parent_id, r.body) == WANT[r.message_id], r.message_id
    order = [(r.conversation_id, r.message_id) for r in got if r.message_id]
    assert order == sorted(order)
    assert quoted_threads.conversations(mails.limit(0)).count() == 0


def test_a_passage_that_many_quote(spark):
    mails = [(2 * i, "Hi") for i in range(400)] + [(2 * i + 1, "> Hi\nHo") for i in range(400)] + [(1000 + i, "> Ho\nagain") for i in range(300)]
    df = spark.createDataFrame(mails, "message_id long, text string").repartition(8)
    got = {r.message_id: r.parent_id for r in quoted_threads.conversations(df).collect()}
    assert all(got[2 * i + 1] == 2 * i for i in range(400)) and all(got[1000 + i] == 799 for i in range(300))
