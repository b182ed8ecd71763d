import itertools

from repopulse.llm import transcripts

# Invented chat turns.
TURNS = [(k, t, r, f"{m}: {text} {k}\nmore of it") for k in range(30) for t, (r, m, text) in enumerate(
    [("system", "Setup", "be kind"), ("user", ("User", "Q")[k % 2], "what is this?"), ("assistant", ("Bot", "A")[k % 2], "this is that")]
)]
LAYOUT = "key long, turn long, role string, text string"


def test_roles_are_recovered_and_rendered(spark, clashing):
    model = transcripts.train(spark.createDataFrame(TURNS, LAYOUT))
    unseen = "Setup: be brief\nUser: how far is it?\nmore of it\nBot: it is near\nmore of it\nnote: of course"
    rows = clashing(spark.createDataFrame([(1, unseen), (2, None), (3, ""), (1, unseen), (4, "\n\n")], "id long, text string"))
    got = {r.id: r for r in transcripts.parse_transcripts(rows, model, "id").collect()}
    assert [(t.role, t.text) for t in got[1].turns][:2] == [("system", "be brief"), ("user", "how far is it?\nmore of it")]
    assert got[1].turns[2].text.startswith("it is near\nmore of it")
    assert got[1].rendered.startswith("<|system|>\nbe brief\n<|end|>\n<|user|>\n")
    assert (got[2].turns, got[2].rendered, got[3].turns) == ([], "", [])


def test_only_speakers_are_cut_off(spark):
    # an invented warning opens one answer in training, and another one unseen
    many = [(k + 100 * copy, *turn) for copy in range(6) for k, *turn in TURNS]
    warned = [(99, 0, "user", "User: may I?"), (99, 1, "assistant", "Warning: it is hot")]
    model = transcripts.train(spark.createDataFrame(many + warned, LAYOUT))
    text = "User: what is this?\nBot: Warning: do not touch the stove\nUser: and that?\nWarning: do not touch it"
    turns = transcripts.turns_of(text, model)
    assert turns[0] == {"role": "user", "text": "what is this?"}
    assert turns[1]["text"].startswith("Warning: do not touch the stove")
    assert "Warning: do not touch it" in turns[-1]["text"]
    long = transcripts.turns_of("\n".join(["User: what is this?", "Bot: this is that"] * 5_000), model)
    assert len(long) == 10_000 and long[-1] == {"role": "assistant", "text": "this is that"}


def test_copies_change_nothing_and_rare_markers_count_together(spark, monkeypatch):
    once = transcripts.train(spark.createDataFrame(TURNS, LAYOUT))
    copied = transcripts.train(spark.createDataFrame(TURNS * 3, LAYOUT))
    assert (once.step == copied.step).all() and (once.first == copied.first).all()
    monkeypatch.setattr(transcripts, "MAX_VALUES", 2)
    few = transcripts.train(spark.createDataFrame(TURNS, LAYOUT))
    # of "", setup, user, q, bot and a, only two are told apart; the openings of the others are not lost
    assert len(few.emit[0]) == 3 and few.emit[0][transcripts.OTHER][4] > -0.1


def best_by_trying_all(model, lines):
    """The likeliest states among all sequences of them."""
    seen = [transcripts.features(line, lines[i - 1] if i else None) for i, line in enumerate(lines)]

    def score(path):
        steps = model.first[path[0]] + sum(model.step[a, b] for a, b in zip(path, path[1:]))
        return steps + sum(values.get(v, values[transcripts.OTHER])[s] for s, f in zip(path, seen) for values, v in zip(model.emit, f))

    return max(itertools.product(range(transcripts.N_STATES), repeat=len(lines)), key=score)


def test_states_equal_brute_force(spark):
    model = transcripts.train(spark.createDataFrame(TURNS, LAYOUT))
    for text in ("Setup: a\nUser: b?\nmore\nBot: c", "b?\n\nBot: c\nnote: d", "Q: a\nA: b\nQ: c\nmore of it"):
        lines = text.split("\n")
        assert tuple(model.states(lines)) == best_by_trying_all(model, lines)


def test_model_without_labels(spark):
    model = transcripts.train(spark.createDataFrame([], LAYOUT))
    assert transcripts.turns_of("a\nb", model)[0]["role"] == "system"
    assert transcripts.parse_transcripts(spark.createDataFrame([], "id long, text string"), model, "id").count() == 0
