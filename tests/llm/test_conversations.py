"""Conversation repair against a version that tries every edit. All turns are made up for the tests."""

import random
from collections import defaultdict

from newslens.llm import conversations
from tests.llm import plain

ROLES = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
TEXTS = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Good. ", "é"]
COLUMNS = "conv_id long, turn long, role string, text string, audit string"


def test_against_every_edit(spark):
    chance = random.Random(4)
    rows = [(i, chance.choice([None, *range(9)]), chance.choice(ROLES), chance.choice(TEXTS), "x")
            for i in range(400) for _ in range(chance.randrange(1, 10))]
    rows += [(None, 1, "user", "Hi.", "x"), (None, 2, "assistant", "Hello.", "x")]
    rows += [(1000, i, ["user", "assistant"][i % 2], f"Turn {i}.", "x") for i in range(400)]
    rows += [(1001, 7, "user", "Again.", "x")] * 300 + [(1002, i, "user", f"Part {i}", "x") for i in range(300)]
    table = spark.createDataFrame(rows, COLUMNS)
    judged = conversations.judge_conversations(table)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(
        conversations.repair_conversations(table, judged)).collect()}
    groups = defaultdict(list)
    for conv_id, *turn, _ in rows:
        groups[conv_id].append(turn)
    found = judged.collect()
    assert len(found) == len(groups)
    for r in found:
        expected, text = plain.conversation(groups[r.conv_id])
        assert tuple(r)[1:] == expected, groups[r.conv_id]
        assert digests.get(r.conv_id, plain.sha("")) == plain.sha(text)


def test_long_runs_repair_in_few_steps():
    cost, audit = conversations.cheapest_edits("u " for _ in range(1_000_001))
    assert cost == 3 * 500_000 + 3 and len(audit) == 1_000_002
    assert conversations.cheapest_edits([]) == (0, "")


def test_empty_table(spark):
    table = spark.createDataFrame([], COLUMNS)
    judged = conversations.judge_conversations(table)
    assert judged.count() == 0
    assert conversations.repair_conversations(table, judged).count() == 0
