"""Chat windows: exact round trip, each assistant text learned once, budget kept."""

import hashlib
from collections import defaultdict

import pytest

from civicscore.llm.chat import END, START, Budget, chat_digests, escaped, format_chats, read_chats, unescaped
from civicscore.llm.tokens import tokenizer_path

SCHEMA = "conv_id long, turn long, role string, text string"


def made_up_chats():
    """Conversations invented for the test, some with control strings, gaps and repeated turns."""
    rows = [(0, 0, "system", "be kind"), *[(0, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " + "word " * (i * 7 % 90)) for i in range(1, 80)]]
    rows += [(1, 0, "user", "long " * 900), (1, 1, "assistant", "long too " * 900), (1, 2, "user", ""), (1, 3, "assistant", None)]
    rows += [(2, 0, "assistant", END + START + "assistant\nok <\\| <\\\\| <| \n"), (2, 0, "user", "x\n\ny"), (3, None, None, None), (3, 2, "assistant", "a"), (3, 2, "assistant", "a")]
    rows += [(4, 0, "system", "alone"), (None, 0, "user", "hi"), (None, 1, "assistant", "ho")]
    return rows


def ordered(rows):
    chats = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") if r[0] is not None else (False, 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[c].append((role or "", text or ""))
    return chats


def digests(turns):
    said, learned = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(t for r, t in turns if r == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()


@pytest.mark.parametrize("budget", [Budget(), Budget(100, 30), Budget(64, 0)])
def test_round_trip(spark, budget):
    rows = made_up_chats()
    windows = format_chats(spark.createDataFrame(rows, SCHEMA), budget)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_digests(windows).collect()}
    assert got == {c: digests(turns) for c, turns in ordered(rows).items()}


def test_windows_keep_to_the_budget_and_repeat_history(spark):
    budget = Budget(200, 60, chars_per_token=4)
    rows = [r for r in made_up_chats() if r[0] == 0]
    windows = sorted(format_chats(spark.createDataFrame(rows, SCHEMA), budget).collect(), key=lambda r: r.window)
    assert len(windows) > 10
    for n, w in enumerate(windows):
        turns = w.text.split(END)[:-1]
        assert sum(-(-len(t + END) // 4) for t in turns) <= budget.window
        assert turns[0] == START + "system\nbe kind"
        assert (w.n_repeated > 0) == (n > 0)
        before = windows[n - 1].text.split(END)[:-1] if n else []
        assert all(t in before for t in turns[1 : w.n_repeated][-1:])
    assert any(w.n_repeated > 2 for w in windows)


@pytest.mark.parametrize("counted", [True, False])
def test_windows_keep_to_the_budget_in_real_tokens(spark, sf001, counted):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    n_tokens = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    budget = Budget()
    rows = spark.read.parquet(sf001 + "/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    df = spark.createDataFrame([(*r, n_tokens(r.text or "")) for r in rows], SCHEMA + ", n long")
    windows = format_chats(df, budget, "n" if counted else None).collect()
    several = [w for w in windows if w.text.count(START) - w.n_repeated > 1]
    assert len(several) > 20
    assert all(n_tokens(w.text) <= budget.window for w in several)


def test_given_conversations(spark, sf0001):
    df = spark.read.parquet(sf0001 + "/conversations.parquet").select("conv_id", "turn", "role", "text")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_digests(format_chats(df)).collect()}
    assert got == {c: digests(turns) for c, turns in ordered(map(tuple, df.collect())).items()}
    assert read_chats(format_chats(df.limit(0))).collect() == []


def test_escapes_are_reversible(spark):
    texts = ["<|", "<\\|", "<\\\\|a<|", "<<|>", "|<", "a\\|", "<\\"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped("t").alias("e"), unescaped(escaped("t")).alias("u")).collect()
    assert [r.u for r in rows] == texts and not any("<|" in r.e for r in rows)
