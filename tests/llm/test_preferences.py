from portflow.llm.preferences import conversations, preference_examples

PAIRS = "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string, id int"
# Made-up chat turns.
ASK, GOOD, BAD, MORE = ("user", "Hé?"), ("assistant", "Yes."), ("assistant", "No <|end|>"), ("user", "Why")


def _render(turns):
    return "".join(f"<|{r or 'user'}|>\n{(t or '').replace('<|', '< |')}<|end|>\n" for r, t in turns)


def test_prompt_is_the_longest_common_prefix(spark):
    rows = [
        (1, [ASK, GOOD], [ASK, BAD]), (2, [ASK, GOOD, MORE, GOOD], [ASK, GOOD, MORE, BAD, MORE]), (3, [ASK], [ASK]), (4, [GOOD], [ASK, GOOD]),
        (5, None, [ASK, BAD]), (6, None, None), (7, [ASK, (None, None)], [ASK, ("user", "")]), (None, [ASK, GOOD], [ASK]), (1, [ASK, GOOD], [ASK, BAD]),
        (8, [("assistant", "x" * 100_000)] * 3, []),
    ]
    got = preference_examples(spark.createDataFrame([(*r, "", 1) for r in rows], PAIRS).coalesce(1)).collect()
    assert len(got) == len(rows)
    for (i, one, two), r in zip(rows, got):
        one, two = one or [], two or []
        shared = next((k for k, (a, b) in enumerate(zip(one, two)) if _render([a]) != _render([b])), min(len(one), len(two)))
        assert (r.conv_id, r.shared_turns, r.prompt) == (i, shared, _render(one[:shared]))
        for text, spans, turns in ((r.chosen, r.chosen_spans, one[shared:]), (r.rejected, r.rejected_spans, two[shared:])):
            assert text == _render(turns)
            assert [text[s.start : s.end] for s in spans] == [_render([t])[len("<|assistant|>\n") :] for t in turns if t[0] == "assistant"]


def test_turns_are_put_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "b", ""), (1, 0, "user", "a", ""), (2, 0, None, None, "")], "conv_id long, turn long, role string, text string, turns string")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in conversations(turns).collect()} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_no_pairs(spark):
    assert preference_examples(spark.createDataFrame([], PAIRS)).collect() == []
