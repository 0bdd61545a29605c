"""Chat formatting: folding of events and exact round trips.  All conversations are made up for the tests."""

import hashlib

from hoplog.llm.chat import CONTROL, fold_events, format_report, render


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip_of_control_strings(spark):
    texts = [*CONTROL, "<\\|im_end|>", "<\\\\|im_end|> <<|im_end|>", "", None, "a\nb", "[[INST]", "plain <tag> \\ $1"]
    rows = [(i, t, role, x) for i, x in enumerate(texts) for t, role in enumerate(["system", "user", "assistant", "assistant"])]
    rows += [(None, None, None, None), (900, 1, "odd\nrole<|im_sep|>", "x"), (901, 0, "user", "same"), (901, 0, "user", "same")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in format_report(table).collect()}
    assert len(got) == len({r[0] for r in rows})
    for conv, r in got.items():
        turns = sorted(((t or 0, role or "", x or "") for c, t, role, x in rows if c == conv), key=lambda t: t[0])
        learned = "".join(x for _, role, x in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{x}\n" for _, role, x in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert format_report(table.limit(0)).count() == 0


def test_texts_hold_no_control_strings(spark):
    rows = [(1, 0, 0, "user", "".join(CONTROL))]
    text = render(spark.createDataFrame(rows, "conv_id long, turn int, part int, role string, text string")).first().formatted
    inside = text.removeprefix("<|im_start|>user<|im_sep|>").removesuffix("<|im_end|>")
    assert not [c for c in CONTROL if c in inside]


def test_deltas_edits_and_regenerations(spark):
    log = [
        (1, 1, 0, "message", "user", "Hello"),
        (1, 2, 1, "message", "assistant", "Hi"),
        (1, 3, 1, "delta", None, " the"),
        (1, 4, 1, "delta", None, "re"),
        (1, 5, 2, "message", "user", "Dropped, for the answer before is made anew"),
        (1, 6, 1, "regenerate", None, "Good"),
        (1, 7, 1, "delta", None, " day"),
        (1, 8, 2, "message", "user", "Thx"),
        (1, 9, 2, "edit", None, "Thanks"),
        (1, 10, 0, "edit", None, "Hello!"),
        (2, 1, 0, "delta", "user", "no start"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn int, kind string, role string, text string")
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in fold_events(events).collect()}
    assert got == {
        (1, 0): ("user", "Hello!"), (1, 1): ("assistant", "Good day"), (1, 2): ("user", "Thanks"),
        (2, 0): ("user", "no start"),
    }
