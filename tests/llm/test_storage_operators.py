"""Archives, shards, page texts and chat windows: round trips and laws. All rows here are made up."""

import hashlib
import os
import random

import pytest

from lendwatch.llm import chat, pages, pieces, shards, warc


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 300_000)]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string").coalesce(2)
    warc.write_archives(df, str(tmp_path / "out"))
    got = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {k: (r["payload_bytes"], r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (300_000, "response", None)
    }


def test_record_without_payload_digest_is_refused():
    data = warc.record(7, "u", b"made up")
    assert warc.describe(data)[:4] == (7, 7, warc.payload_digest(b"made up"), "response")
    with pytest.raises(ValueError, match="no payload digest"):
        warc.describe(data.replace(b"WARC-Payload-Digest", b"X-Payload-Digest"))


def test_damaged_archives_are_refused():
    data = b"".join(warc.frames(iter([warc.record(k, "u", b"text %d" % k * 50) for k in range(20)])))
    assert len(list(warc.unpack(data))) == 20
    with pytest.raises(ValueError):
        list(warc.unpack(data[:-5]))
    with pytest.raises(ValueError):
        warc.parse(warc.record(1, "u", b"abc").replace(b"Content-Length: ", b"Content-Length: 1", 1))


def test_shards_are_even_and_gapless(spark, odd):
    rng = random.Random(1)
    rows = [(k, "copy " * 40 if k % 3 == 0 else f"{k} " * rng.randrange(1, 300), rng.choice(["en", None]), f"s{k % 7}") for k in range(3000)]
    got = shards.deal(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 6 and sizes.max() < 1.05 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert shards.deal(odd).count() == 12
    assert shards.deal(odd.limit(0)).count() == 0


def test_page_text_without_surroundings(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Top</header><nav><ul><li>Menu</ul></nav><div class='cookie-note'>We use</div>"
        "<article class=post-12><h1>Head &amp; more</h1><p>One <b>two\n three<br>four<p>Five<!-- no > --> 5 < 6<script>if (a < b) {}</script></article>"
        "<div id=comments><p>First!</p></div><footer>&copy;</footer>"
    )
    df = spark.createDataFrame([(1, "http://h/1", page), (2, "http://h/2", None), (3, None, "<p>Alone"), (4, "x", "<a <!-- <"), (5, "http://h/3", "<" * 50_000)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(df).collect()}
    assert got[1] == "Head & more\nOne two three four\nFive 5 < 6"
    assert got[2] == "" and got[3] == "Alone" and len(got) == 5


def test_page_text_survives_misleading_layouts():
    """Layouts that name surroundings around or inside the article keep it whole; real surroundings stay out."""
    story = "<h1>Head</h1>" + "<p>Some words of the story, told at length. </p>" * 12
    expected = "Head" + "\nSome words of the story, told at length." * 12
    comments = "<div id=comments><h2>Two comments</h2>" + "<article class=comment><p>I have read this and think otherwise.</p></article>" * 30 + "</div>"
    around = "<nav><a href=x>Home</a></nav><div class=sidebar><p>Popular now</p></div><div class=share><a href=x>Share this</a></div><footer>End</footer>"
    for layout in (
        "<form id=aspnetForm>{}</form>", '<div class="site-content no-sidebar">{}</div>', "<div id=content class=has-sidebar>{}</div>", '<div class="post comments-open">{}</div>',
        "<article>{}</article>", "<article><div class=social-science>{}</div></article>",
    ):
        assert pages.main_text(layout.format(story) + around, []) == expected, layout
        assert pages.main_text(layout.format(around + story + comments), []) == expected, layout


def test_page_text_keeps_all_parts_of_an_article():
    long = "<p>" + "Some words of the story. " * 20 + "</p>"
    links = "<div class=more>" + "<a href=x>Another story</a> " * 9 + "</div>"
    layouts = [
        f"<article><h1>Head</h1><p>Lead</p><div class=entry-content>{long}</div></article>{links}",
        f"<main><h1>Head</h1><article><div class=lead><p>Lead</p></div><div class=text>{long}</div></article></main>{links}",
        f"<article><section class=a><h1>Head</h1></section><section class=b><p>Lead</p></section><section class=c>{long * 3}</section></article>{links}",
        f"<div class=page><h1>Head</h1><p>Lead</p><div class=wrap><div class=text>{long}</div></div></div>{links}",
        f"<main><article class=full><h1>Head</h1><p>Lead</p>{long}</article><article class=card><p>Another story in short</p></article></main>",
    ]
    for layout in layouts:
        text = pages.main_text(f"<html><body>{layout}</body></html>", [])
        assert text.startswith("Head\nLead\nSome words") and "Another" not in text, layout


def test_pages_of_a_rare_template_keep_their_article(spark):
    text = "Some words of the story. " * 20
    common = f"<body><div class=post><p>{text}</p></div><div class=links><a href=x>Another story</a></div></body>"
    rare = f"<body><div class=post><p>Posted today</p></div><article><h1>Head</h1><p>{text}</p></article></body>"
    df = spark.createDataFrame([(k, f"http://h/{k}", rare if k == 0 else common) for k in range(30)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.extract_pages(df).collect()}
    assert got[0] == f"Head\n{text.strip()}"
    assert {got[k] for k in range(1, 30)} == {text.strip()}


def test_chats_are_learnt_once_and_read_back(spark):
    rng = random.Random(9)
    parts = ["</s>", "[INST] ", "<\\s>", "\\", "\n", "<s>user\n", "[/INST]", "hello ", "<<SYS>>", "é"]
    rows = []
    for conv in range(30):
        for turn in range(rng.randrange(1, 12)):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            rows.append((conv, turn, role, "".join(rng.choice(parts) for _ in range(rng.randrange(60)))))
    rows += [(50, None, None, None), (None, 1, "assistant", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(df, budget=200, history=60)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    windows = chat.format_chats(df, budget=200, history=60).where("window > 0 and conv_id = 1").collect()
    assert all(w["text"].startswith("<s>system\n") for w in windows)


def test_chat_windows_keep_to_the_budget_in_real_tokens(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        coder = pieces.PieceCoder(file.read())
    rng = random.Random(3)
    parts = ["é", "7", " ", "  ", "▁", "\n", "</s>", "><", "ss", " word", "🙂", "<s>", "longer words here"]
    rows = [(conv, turn, "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2], "".join(rng.choice(parts) for _ in range(rng.randrange(50)))) for conv in range(30) for turn in range(40)]
    rows += [(99, 0, "system", "é7 " * 40), (99, 1, "user", "é7 " * 50), (99, 2, "assistant", "yes")]
    turns = [chat.make_turn(role, text, chat.inner_tokens(coder, text)) for _, _, role, text in rows]
    for at in range(0, len(turns), 9):
        text = chat.Window(own=turns[at : at + 9]).written()[0]
        assert chat.window_tokens(coder, turns[at : at + 9]) == len(coder.encode(text))
    windows = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=300, history=60).collect()
    assert len(windows) > 60
    assert all(len(coder.encode(w["text"])) <= 300 for w in windows if len(chat.TURN.findall(w["text"])) > 1)
