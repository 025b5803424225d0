import random

from milkrun.llm.quotations import passages, rebuild_conversations


def test_passages():
    text = "Hi\nthere\n\nOn Monday Kim wrote:\n> one\n> two\n>> deep\n> > deeper line\n\nbye"
    assert passages(text) == [(0, "Hi\nthere"), (1, "one\ntwo"), (2, "deep\ndeeper line"), (0, "bye")]
    assert passages("Kim wrote:\n> x") == [(1, "x")] and passages("") == []


def test_threads_without_quotes(spark):
    """The messages are made up for the test."""
    rows = [
        (1, 0, "a", "Where do we\nmeet?"), (1, 1, "b", "And when?"), (1, 2, "c", "> Where do we meet?\nAt the bridge."),
        (1, 3, "d", ">> where do we meet?\n> At the bridge.\nFine."), (1, 4, "b", "> never said\nHm."), (1, 5, "a", "> And when?\n\nAt noon.\n\nBye."),
        (2, 0, "a", "> And when?\nOther."), (1, 6, None, None), (None, 1, "x", "> And when?\nLost."), (1, 3, "d", ">> where do we meet?\n> At the bridge.\nFine."),
    ]
    df = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, thread int")
    got = sorted((tuple(r) for r in rebuild_conversations(df).collect()), key=str)
    assert got == sorted([
        (1, 0, 0, None, "a", "Where do we\nmeet?", 0, 0), (1, 1, 1, None, "b", "And when?", 0, 0), (1, 0, 2, 0, "c", "At the bridge.", 1, 1),
        (1, 0, 3, 2, "d", "Fine.", 2, 2), (1, 0, 3, 2, "d", "Fine.", 2, 2), (1, 4, 4, None, "b", "Hm.", 1, 0), (1, 1, 5, 1, "a", "At noon.\n\nBye.", 1, 1),
        (2, 0, 0, None, "a", "Other.", 1, 0), (1, 6, 6, None, None, "", 0, 0), (None, 1, 1, None, "x", "Lost.", 1, 0)], key=str)
    assert rebuild_conversations(df.limit(0)).count() == 0


def test_quoted_parts_and_answers_between_quotes(spark):
    """The messages are made up for the test."""
    long = "We could meet at the old bridge by the river on Monday. Bring a map. Who will carry the boat from the house down to the water?"
    rows = [(1, 0, "a", long), (1, 1, "b", "Hello all, this is something else."), (1, 2, "c", "> the old bridge by the river on\n> Monday. Bring\nFine."),
            (1, 3, "d", "> We could meet at the old bridge by the river on Monday.\nYes.\n> Who will carry the boat from the house down to the water?\nI will."),
            (1, 4, "b", "> Bring a map.\nWhich?"), (1, 5, "b", "> a quote of some other message that nobody here has ever said\nHm.")]
    got = rebuild_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: (r.reply_to, r.n_linked) for r in got} == {0: (None, 0), 1: (None, 0), 2: (0, 1), 3: (0, 2), 4: (0, 1), 5: (None, 0)}


def test_recall_of_edited_quotes(spark):
    """Long quotes with some words changed, from messages of random words made up for the test."""
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        said = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(60, 200))]
        first = rng.randrange(len(said) - 40)
        quote = said[first:first + rng.randint(30, 120)]
        for _ in range(len(quote) // 30):
            quote[rng.randrange(len(quote))] = "changed"
        rows += [(conv, 0, "a", " ".join(said)), (conv, 1, "b", " ".join(f"w{rng.randrange(5000)}" for _ in range(50))), (conv, 2, "c", "> " + " ".join(quote) + "\nYes.")]
    got = rebuild_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).where("turn = 2")
    assert sum(r.reply_to == 0 for r in got.collect()) >= 0.95 * 150
