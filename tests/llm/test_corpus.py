"""Corpus operators against brute force on small texts.  All texts, turns and
personal data in this file are made up for the tests."""

import hashlib
import os
import random
import re
import struct
import time
from collections import Counter

import pytest
import tiktoken

from attrhouse.llm import byte_bpe, chat, decontamination, jobs, line_dedup, near_dups, pii, repeats, token_counts, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.tokenizer()


@pytest.fixture(scope="module")
def encoding(tokenizer):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})


def table(spark, texts):
    """Texts with ids, and an extra column whose name clashes with output columns."""
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, N_Tokens string")


def odd_texts():
    pick = random.Random(3)
    parts = ["'s", "'re", "'", " ", "  ", "\n", "a", "word", "7", "²", "!", "é", "漢", "\u3000", "🙂", "\x00"]
    return [None, "", " ", "ab" * 3000, "'" * 500, *("".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(300))]


def test_encoding_and_decoding_match_the_library(spark, tokenizer, encoding):
    texts = odd_texts()
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(table(spark, texts), tokenizer), tokenizer).collect()}
    for k, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert bytes(got[k].token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(got[k].decoded).decode() == (text or "") and got[k].n_tokens == len(ids)


def test_counts_after_edits_equal_a_full_count(spark, tokenizer, encoding):
    pick = random.Random(5)
    texts = [None, "", "one", *(" ".join(pick.choices(["it's", "word", "12", "é!", "\n"], k=600)) for _ in range(20))]
    rows = [(k, t, [(pick.randint(0, 3000), 0, "new 's")] + [(a := pick.randint(0, 3000), a + pick.randint(0, 900), None)])
            for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, edits array<struct<start: int, end: int, text: string>>")
    for r in token_counts.apply_edits(token_counts.build_trees(df, tokenizer), tokenizer).collect():
        assert r.n_tokens == len(encoding.encode_ordinary(r.text))
        expected = texts[r.doc_id] or ""
        for start, end, new in rows[r.doc_id][2]:
            start = min(start, len(expected))
            expected = expected[:start] + (new or "") + expected[max(start, end):]
        assert r.text == expected


def test_conversations_are_read_back_exactly(spark):
    rows = [(1, 0, "user", "\\</turn> <text>\\\\<"), (1, 1, "assistant", "<turn>\\"), (1, 2, None, None), (1, 3, "assistant", "é🙂"),
            (2, 5, "assistant", ""), (2, 5, "assistant", ""), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.read_turns(chat.format_conversations(df)).collect()}
    assert bytes(got[1].turns).decode() == "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    assert bytes(got[1].loss_text).decode() == "<turn>\\é🙂" and got[1].n_turns == 4
    assert got[2].n_turns == 2 and got[None].n_turns == 1
    assert chat.read_turns(chat.format_conversations(df.limit(0))).count() == 0


def test_repeated_lines_keep_the_earliest(spark):
    line = "one two three four five six"
    texts = [line, "short line\n" + line, line.replace("three", "3"), line + " seven", "one two four three five six", None, "", "short line"]
    got = {(r.doc_id, r.line_no, r.edited) for r in line_dedup.repeated_lines(table(spark, texts)).collect()}
    assert got == {(1, 1, False), (2, 0, True), (3, 0, True), (7, 0, False)}
    left = {r.doc_id: r.text for r in line_dedup.remove_lines(table(spark, texts), line_dedup.repeated_lines(table(spark, texts))).collect()}
    assert left == {0: line, 1: "short line", 4: texts[4], 5: None, 6: ""}


def test_exact_copies_of_short_lines_and_of_lines_without_blanks_are_found(spark):
    lines = ["Share", "name\tcity\tcountry\tphone\tmail\tfax", "\u6f22\u5b57\u304b\u306a\u4ea4\u3058\u308a\u6587", "", "  ", " \t     \u3000"]
    got = line_dedup.repeated_lines(table(spark, ["\n".join(lines), "\n".join(lines), "Shares"])).collect()
    assert {(r.doc_id, r.line_no, r.kept_doc_id, r.edited) for r in got} == {(1, k, 0, False) for k in range(3)}


def test_reparameterised_items_are_found(spark):
    item = "if a train goes 60 km in 2 hours how far does it go in 2 days at that speed"
    texts = ["so, " + item, item.replace("60", "75").replace("2", "3"), item.replace("in 2 days", "in 9 days"),
             "a train goes far in a day", None, ""]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id bigint, text string")
    assert {r.doc_id for r in decontamination.contaminated(table(spark, texts), items).collect()} == {0, 1}


def test_personal_data_matches_the_formats(spark):
    texts = ["mail a@b.c@d.e or x@y, 1.2.3.4.5 and 300.1.1.1", "é +12 345-678.90 card 4111 1111 1111 1111 not 4111 1111 1111 1112", None, "1" * 20000]
    got = {r.doc_id: r for r in pii.span_report(table(spark, texts)).collect()}
    assert got[0].spans.startswith("email:5:10,ip:23:30") and got[1].spans.startswith("card:22:41,phone:2:16")
    assert got[2].spans == "" and got[3].n_card == 0


def test_long_texts_full_of_addresses_and_words_without_end_are_read_in_seconds(spark):
    texts = ["10.0.0.1 password: hunter " * 100_000, "1.2.3.4"]
    begin = time.time()
    got = {r.doc_id: r for r in pii.span_report(table(spark, texts)).collect()}
    assert got[0].n_ip == 100_000 and got[1].spans == "ip:0:7"
    model = toxicity.CharacterModel.from_counts({"  a": 3, " ab": 2, "aba": 4, "bab": 4, "ab ": 1})
    assert set(model.restore("4b" * 200_000)) == {"a", "b"}
    assert time.time() - begin < 120


def test_a_chain_of_near_lines_is_one_group_that_its_earliest_line_stands_for(spark):
    line = "one two three four five six seven"
    chain = [line]
    for word, new in (("one", "1"), ("three", "3"), ("five", "5"), ("seven", "7")):
        chain.append(chain[-1].replace(word, new))
    got = {r.doc_id: r.kept_doc_id for r in line_dedup.repeated_lines(table(spark, chain)).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 0}


def within_one_word(a, b):
    """Whether one word replaced, added or left out turns one line into the other, by trying every place."""
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_removed_lines_match_a_comparison_of_all_lines(spark):
    pick = random.Random(21)
    lines = [" ".join(pick.choices("abcd", k=pick.randint(4, 8))) for _ in range(250)]
    long = [len(line.split(" ")) >= line_dedup.MIN_WORDS for line in lines]
    repeated = {k for k in range(len(lines)) if any(
        lines[j] == lines[k] or long[j] and long[k] and within_one_word(lines[j], lines[k]) for j in range(k))}
    got = line_dedup.repeated_lines(table(spark, lines)).collect()
    assert {r.doc_id for r in got} == repeated and not repeated & {r.kept_doc_id for r in got}


def test_items_made_of_numbers_are_found_by_their_values(spark):
    items = spark.createDataFrame([(1, "3 5 7 11 13 17 19"), (2, "3 5 7 11 13 17 19 are the first odd primes in order")], "item_id bigint, text string")
    texts = ["1 2 4 8 16 32 64", "see 3 5 7 11 13 17 19", "9 5 7 11 13 17 19 are the first odd primes in order"]
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(table(spark, texts), items).collect()} == {(1, 1), (2, 2)}


def test_a_text_that_repeats_a_line_is_still_a_near_copy(spark):
    pick = random.Random(22)
    body = " ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(200))
    texts = [body, body + "\n" + "\n".join(["ten words that this text says again and again here"] * 50), "other " + " ".join(f"v{k}" for k in range(90))]
    assert {r.doc_id: r.class_id for r in near_dups.near_duplicate_groups(table(spark, texts)).collect()} == {0: 0, 1: 0, 2: 2}


def test_groups_match_a_comparison_of_all_pairs(spark):
    pick = random.Random(23)
    texts = []
    for _ in range(25):
        body = pick.choices([f"w{k}" for k in range(3000)], k=pick.randint(40, 200))
        for _ in range(pick.randint(1, 5)):
            copy = [w if pick.random() > 0.012 else "new" for w in body]
            texts.append(" ".join(copy + pick.choice([[], body[:20] * 6])))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert {r.doc_id: r.class_id for r in near_dups.near_duplicate_groups(table(spark, texts)).collect()} == dict(enumerate(root))


def test_copies_and_near_copies_share_a_class(spark):
    pick = random.Random(1)
    words = [f"w{k}" for k in range(500)]
    base = pick.choices(words, k=200)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 200, 10)]
    texts = [" ".join(base), " ".join(base), *near, *(" ".join(pick.choices(words, k=150)) for _ in range(10)), "", "", None, "a b", "a b"]
    got = {r.doc_id: r.class_id for r in near_dups.near_duplicate_groups(table(spark, texts)).collect()}
    assert len(got) == len(texts) and {got[k] for k in range(22)} == {0}
    assert all(got[k] == k for k in range(22, 36)) and got[36] == 35


def test_near_copies_are_found_among_unlike_documents_with_a_common_passage(spark):
    pick = random.Random(8)
    own = lambda n: [f"w{pick.randrange(10 ** 6)}" for _ in range(n)]
    passage = own(100)
    bodies = [own(80) for _ in range(60)]
    texts = [" ".join(passage + b) for b in bodies] + [" ".join(passage + b[:-3] + own(3)) for b in bodies]
    got = {r.doc_id: r.class_id for r in near_dups.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {k: k % 60 for k in range(120)}
    assert near_dups.near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_near_copies_are_found_among_filled_in_copies_of_one_form(spark):
    pick = random.Random(12)
    own = lambda n: [f"w{pick.randrange(10 ** 9)}" for _ in range(n)]
    form, fields = own(174), [own(10) for _ in range(400)]
    # two with the same fields are 0.82 alike, any others 0.74
    texts = [" ".join(form + f + own(20)) for _ in range(2) for f in fields]
    got = {r.doc_id: r.class_id for r in near_dups.near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {k: k % 400 for k in range(800)}


def test_copies_of_one_original_that_are_unlike_each_other_stay_together(spark):
    pick = random.Random(9)
    original = [f"w{pick.randrange(10 ** 6)}" for _ in range(200)]
    texts = []
    for k in range(40):
        copy = list(original)
        for part in range(4):  # 20 of 196 shingles change: 0.81 like the original, 0.66 like another copy
            copy[50 * part + 5 + k] = "changed"
        texts.append(" ".join(copy))
    texts.insert(25, " ".join(original))
    got = near_dups.near_duplicate_groups(table(spark, texts)).collect()
    assert len(got) == 41 and {r.class_id for r in got} == {0}


@pytest.mark.parametrize("indexed", [repeats.INDEX_BYTES, 0])
def test_repeated_passages_match_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(repeats, "INDEX_BYTES", indexed)
    pick = random.Random(4)
    noise = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = noise(600)
    texts = [noise(300) + passage + noise(50), passage[100:] + noise(500), "xy" * 500, passage[:399], None, "", noise(900), passage]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + 400] for t in data for k in range(len(t) - 399))
    for r in repeats.remove_repeats(table(spark, texts).withColumnRenamed("N_Tokens", "spans")).collect():
        text = data[r.doc_id]
        gone = {k + j for k in range(len(text) - 399) if seen[text[k:k + 400]] > 1 for j in range(400)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(text) if k not in gone) and r.n_removed == len(gone)


@pytest.mark.parametrize("indexed", [repeats.INDEX_BYTES, 0])
def test_texts_are_dealt_out_once_to_remove_repeats(spark, monkeypatch, tmp_path, indexed):
    monkeypatch.setattr(repeats, "INDEX_BYTES", indexed)
    pick = random.Random(21)
    noise = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage = noise(600)
    rows = [(k, noise(400) + "ABCDEFGHIJKLMNOPQRST"[k] + passage + "ABCDEFGHIJKLMNOPQRST"[k] + noise(400)) for k in range(20)] + [(None, passage)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/texts")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = repeats.remove_repeats(spark.read.parquet(f"{tmp_path}/texts"))
        got = kept.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.n_removed for r in got) == [0] + [600] * 20
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", plan)


def test_a_passage_quoted_everywhere_is_not_indexed_at_once(spark, monkeypatch):
    pick = random.Random(14)
    noise = lambda n: "".join(pick.choices("abcdefgh ", k=n))
    passage, index, limit = noise(450), repeats._index, repeats.INDEX_BYTES
    texts = [noise(360) + passage + noise(400) for _ in range(1500)]

    def bounded(batches):
        held, size = list(batches), Counter()
        for batch in held:
            for anchor, region in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                size[anchor] += len(region)
        assert max(size.values(), default=0) <= limit
        yield from index(iter(held))

    monkeypatch.setattr(repeats, "_index", bounded)
    seen = Counter(hash(t[k:k + 400]) for t in texts for k in range(len(t) - 399))
    for r in repeats.remove_repeats(table(spark, texts).withColumnRenamed("N_Tokens", "spans")).collect():
        text = texts[r.doc_id]
        starts = [k for k in range(len(text) - 399) if seen[hash(text[k:k + 400])] > 1]
        assert bytes(r.kept).decode() == text[:starts[0]] + text[starts[-1] + 400:]


def test_disguised_words_are_restored_and_scored(spark):
    pick = random.Random(6)
    civil = ["good", "morning", "window", "letter", "garden", "stone", "river", "music"]
    texts = [" ".join(pick.choices(civil, k=30) + ["horrid"] * (k % 4 == 0)) for k in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    scorer = toxicity.fit(docs, labels)
    assert scorer.read("h0rr!d") == "horid" or scorer.read("h0rr!d") == "horrid"
    got = [r.score for r in toxicity.score(table(spark, ["good horrid river", "good river", None, "h.o.r.r.i.d stone"]), scorer).orderBy("doc_id").collect()]
    assert got[0] > 0.5 > got[1] and got[2] < 0.5 < got[3]


def test_digest_of_documents(spark, encoding):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in jobs.read(spark, data, "documents").collect()}
    for r in jobs.encoded_documents(spark, data).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
