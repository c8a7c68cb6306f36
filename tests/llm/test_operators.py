"""Corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, personal data and secrets included.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from starmetrics.llm import (
    decontamination,
    near_duplicates,
    page_text,
    personal_data,
    pieces,
    quality_rules,
    quality_trees,
    repeated_lines,
    repeated_passages,
    toxicity,
)
from starmetrics.llm.labelled import held_out
from starmetrics.llm.page_layouts import labelled_pages
from tests.conftest import data_dir

ODD = [None, "", " \n\t ", "a", "one two three four", "  two  spaces\n\n\nand lines \n", "x" * 5000, "▁ ﬁ é́ 　\x00 <s>"]


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghinorst", k=draw.randint(2, 8))) for _ in range(words))


def table(spark, texts):
    """Documents with a column whose name clashes with ones that the operators make."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    base = [prose(draw, draw.randint(30, 150)) for _ in range(30)]
    changed = [" ".join(w if i != 12 else "changed" for i, w in enumerate(t.split())) for t in base[:10]]
    return ODD + base + changed + base[5:9] + ["\n".join([base[0], base[1], base[0]])]


def test_pieces_equal_the_library_and_decode_back(spark, texts):
    model = pieces.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_and_decode(table(spark, texts), model).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert pieces.decode(pieces.encode(table(spark, []), model), model).count() == 0


def test_repeated_words_equal_brute_force(spark, texts):
    rows = {r.doc_id: r for r in quality_rules.ledger(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(k, k + 5)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(covered))


def test_ablations_count_each_rule(spark, texts):
    rows = quality_rules.ledger(table(spark, texts))
    found = {r.rule: (r.broken_by, r.only_reason_for) for r in quality_rules.ablations(rows, quality_rules.STRICT).collect()}
    failures = [r.failures for r in rows.collect()]
    for bit, rule in enumerate(quality_rules.RULES):
        assert found[rule] == (sum(f >> bit & 1 for f in failures), sum(f == 1 << bit for f in failures))


def test_near_duplicates_equal_brute_force(spark, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 75 * len(x | y) > 0:
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def family_of_copies(draw: random.Random, least: int, most: int) -> list[list[str]]:
    """The words of 700 copies of one text, each with ``least`` to ``most`` of its 200 words changed."""
    family = []
    base = prose(draw, 200).split()
    for _ in range(700):
        changed = list(base)
        for place in draw.sample(range(200), draw.randint(least, most)):
            changed[place] = prose(draw, 1)
        family.append(changed)
    return family


def groups_by_brute_force(texts: list[list[str]]) -> dict[int, int]:
    """Group of each text of five words or more, from a comparison of all pairs."""
    numbers: dict[tuple, int] = {}
    held = np.zeros((len(texts), 60_000), np.float32)
    for row, words in enumerate(texts):
        held[row, [numbers.setdefault(tuple(words[k : k + 5]), len(numbers)) for k in range(len(words) - 4)]] = 1
    shared, sizes = held @ held.T, held.sum(1)
    linked = 100 * shared >= 75 * (sizes[:, None] + sizes - shared)
    group, former = np.arange(len(texts)), None
    while not np.array_equal(group, former):
        former, group = group, np.where(linked, group, len(texts)).min(1)
    return dict(enumerate(group.tolist()))


def test_no_link_is_lost_in_a_large_family_of_copies(spark):
    family = family_of_copies(random.Random(4), 4, 8)
    group = groups_by_brute_force(family)
    documents = table(spark, [" ".join(words) for words in family])
    found = near_duplicates.near_duplicates(documents, exact=True).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    quick = near_duplicates.near_duplicates(documents).collect()
    assert np.mean([r.component_id == group[r.doc_id] for r in quick]) >= 0.95


def test_buckets_are_compared_to_the_end(spark):
    family = family_of_copies(random.Random(6), 5, 9)
    found = near_duplicates.near_duplicates(table(spark, [" ".join(words) for words in family])).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_brute_force(family)


def test_short_texts_find_their_near_copies(spark):
    draw = random.Random(8)
    # Three shingles of four in common, the fewest that make a link of two different sets.
    texts = [words[:end] for words in (prose(draw, 8).split() for _ in range(3000)) for end in (8, 7)]
    found = near_duplicates.near_duplicates(table(spark, [" ".join(words) for words in texts])).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_passages_equal_brute_force(spark, texts):
    raw = [(text or "").encode() for text in texts]
    counts = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    for row in repeated_passages.without_repeats(table(spark, texts)).collect():
        data = raw[row.doc_id]
        gone = {j for i in range(len(data) - 199) if counts[data[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(row.kept) == bytes(x for i, x in enumerate(data) if i not in gone)


def test_blocks_of_a_crowded_gram_do_not_meet_in_one_range(spark, monkeypatch):
    draw, runs = random.Random(3), []
    passage = prose(draw, 60)
    around = [f"{prose(draw, 40)} {passage} {prose(draw, 40)}" for _ in range(40)]
    make = repeated_passages.sorted_runs
    monkeypatch.setattr(repeated_passages, "RANGE_BLOCKS", 10)
    monkeypatch.setattr(repeated_passages, "sorted_runs", lambda *given: runs.append(make(*given)) or runs[-1])
    test_passages_equal_brute_force(spark, around + [around[0][:500], passage[3:240], "x" * 500])
    sizes = Counter(s.gram for r in runs[0].collect() for s in r.suffixes)
    assert max(sizes.values(), default=0) <= 10


def test_no_range_of_the_merge_gets_over_twice_its_share(spark):
    text, ranges = prose(random.Random(9), 20_000), 8
    listed = spark.createDataFrame([(text, repeated_passages.blocks(text))], f"text string, {repeated_passages.BLOCKS}")
    sizes = [len(r.suffixes) for r in repeated_passages.sorted_runs(listed, ranges).collect()]
    assert len(sizes) == ranges and max(sizes) < 2 * sum(sizes) / ranges


def test_loser_tree_merges_runs_with_right_prefix_lengths():
    draw = random.Random(2)
    runs = [sorted(bytes(draw.choices(b"ab", k=draw.randint(1, 9))) for _ in range(n)) for n in (0, 1, 7, 30, 12)]
    coded = [repeated_passages.front_coded([(x, b"", 1, 0, 0) for x in run]) for run in runs]
    last, made = b"", []
    wanted = sorted(x for run in runs for x in run)
    for (shared, _), suffix in zip(repeated_passages.merged(coded), wanted, strict=True):
        assert shared == repeated_passages.common(last, suffix, 0)
        last = suffix
        made.append(suffix)
    assert made == wanted


def test_leaks_are_found_with_one_changed_word_and_clean_texts_are_not(spark):
    draw = random.Random(9)
    items = [prose(draw, n) for n in (25, 60, 3)]
    edited = items[1].split()
    edited[3] = "other"
    documents = [f"{prose(draw, 20)} {items[0]} {prose(draw, 9)}", prose(draw, 80), " ".join(edited), None, "", items[2]]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None)], "item_id long, text string")
    found = decontamination.leaks(table(spark, documents), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(0, 0, 20), (2, 1, 0)}


def test_few_windows_go_to_the_documents_and_many_meet_their_texts(spark):
    draw = random.Random(10)
    items = [prose(draw, n) for n in (12, 40)]
    both = f"{items[1]} {prose(draw, 30)} {items[0]}"
    rows = [(1, both), (1, both), (1, "short"), (2, prose(draw, 50)), (3, f"{items[0]} {items[0]}"), (None, both), (4, None), (5, " "), (6, items[0][:-1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")

    def plan():
        found = decontamination.windows(documents, decontamination.item_table(benchmark))
        return found._jdf.queryExecution().executedPlan().toString()

    def found():
        return {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in decontamination.leaks(documents, benchmark).collect()}

    wanted = {(1, 1, 0, 40), (1, 0, 70, 12), (3, 0, 0, 12), (6, 0, 0, 12)}
    assert "SortMergeJoin" not in plan() and found() == wanted
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = plan()
        assert found() == wanted
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The plan begins with its last step: shingles are made after the texts without windows are gone.
    assert many.index("transform(") < many.index("LeftSemi") and "transform(" not in many[many.index("LeftSemi") :]


def test_only_the_earliest_long_line_stays(spark, texts):
    long = prose(random.Random(1), 25)
    rows = repeated_lines.without_repeats(table(spark, ["x\n" + long, long.upper() + "\ny", None, "y\ny"])).collect()
    assert {r.doc_id: r.text for r in rows} == {0: "x\n" + long, 1: "y", 2: None, 3: "y\ny"}


def test_lines_left_and_their_counts_equal_brute_force(spark, texts, tmp_path):
    shared = [prose(random.Random(i), 18 + i) for i in range(5)]
    made = [*texts, "Read more\nx", "y\n \nread  more", "\n".join(shared), "\n".join(["new", *shared[::-1], "end"]), shared[4] + "\n"]
    table(spark, made).write.parquet(f"{tmp_path}/documents.parquet")
    lines = [(i, m.start(), m.end(), m.group().lower().split()) for i, text in enumerate(made) for m in re.finditer(r"[^\n]+", text or "")]
    copies, seen = Counter(tuple(words) for *_, words in lines), set()
    gone, repeated = {i: [] for i in range(len(made))}, Counter()
    for i, start, end, words in lines:
        repeated[i] += bool(words) and copies[tuple(words)] > 1
        if tuple(words) in seen and len(words) >= repeated_lines.LEAST_WORDS:
            gone[i].append((start, end))
        seen.add(tuple(words))
    passages = shared_passages(made)
    for row in repeated_lines.repeated_lines(spark, str(tmp_path)).collect():
        text = made[row.doc_id]
        spans = gone[row.doc_id] + [(a, b) for a, b, earlier in passages[row.doc_id] if earlier]
        left = [k for k in range(len(text or "")) if not any(a <= k <= b for a, b in spans)]
        assert row.text == (None if text is None else "".join(text[k] for k in left))
        assert [k for span in row.kept for k in range(span.start, span.end)] == left
        assert (row.n_repeated_lines, row.n_removed) == (repeated[row.doc_id], len(gone[row.doc_id]))
        covered = [any(a <= k < b for a, b, _ in passages[row.doc_id]) for k in range(len(text or ""))]
        assert row.n_repeated == sum(b and not a for a, b in zip([False, *covered], covered))


def shared_passages(texts):
    """For each text its runs of 50 words that start elsewhere too, and whether an earlier place has them."""
    places = {}
    for i, text in enumerate(texts):
        words = [(m.span(), m.group().lower()) for m in re.finditer(r"\S+", text or "")]
        for k in range(len(words) - 49):
            run = words[k : k + 50]
            places.setdefault(tuple(w for _, w in run), []).append((i, run[0][0][0], run[-1][0][1]))
    found = {i: [] for i in range(len(texts))}
    for same in places.values():
        for n, (i, start, end) in enumerate(same if len(same) > 1 else ()):
            found[i].append((start, end, n > 0))
    return found


def test_passages_are_found_wherever_their_lines_break(spark):
    draw = random.Random(7)
    passage, short = prose(draw, 60).split(), prose(draw, 45)
    before, after = prose(draw, 30), prose(draw, 30)
    made = [
        f"{before} {' '.join(passage)} {short}",
        f"{after}\n{' '.join(passage[:20])}\n{' '.join(passage[20:]).upper()} {before[:40]}",
        f"{after[:50]} {short} {after[50:]}",
    ]
    rows = {r.doc_id: r for r in repeated_lines.without_repeats(table(spark, made)).collect()}
    assert [rows[i].n_repeated for i in range(3)] == [1, 1, 0]
    assert [rows[i].text for i in range(3)] == [made[0], f"{after}\n{before[:40]}", made[2]]


def test_exact_spans_and_learnt_secrets(spark):
    token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    line = f'mail a.b@c.example.org from 10.0.0.1, card 4539 1488 0343 6467, call +1 (614) 555-8001, token = "{token}" v2.0'
    data = table(spark, [line] * 30 + ODD)
    weights = personal_data.train(data)
    spans = personal_data.find(data, weights).where("doc_id = 0").first().spans
    assert [(s.kind, line[s.start : s.end]) for s in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (614) 555-8001"), ("secret", token),
    ]
    cleaned = {r.doc_id: r.text for r in personal_data.redact(data, weights).collect()}
    assert cleaned[0] == 'mail <EMAIL> from <IP>, card <CARD>, call <PHONE>, token = "<SECRET>" v2.0'
    assert [cleaned[30 + i] for i in range(len(ODD))] == ODD


def test_marginals_equal_enumeration():
    scores, parents, pairs = [0.3, -1.0, 0.7, 0.2], [-1, 0, 0, 1], np.array([[0.5, -0.2], [-0.7, 0.9]])
    weight, total = np.zeros(4), 0.0
    for code in range(16):
        state = [code >> i & 1 for i in range(4)]
        w = np.exp(np.dot(scores, state) + sum(pairs[state[parents[i]], state[i]] for i in (1, 2, 3)))
        weight, total = weight + w * np.array(state), total + w
    assert np.allclose(page_text.marginals(scores, parents, pairs)[0], weight / total)


def test_main_text_of_pages(spark):
    model = page_text.train(labelled_pages())
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three</article><footer>&copy; me</footer>"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    found = {r.page_id: r.text for r in page_text.extract(rows, model).collect()}
    assert found == {1: "A & B\n\nOne two.\n\nThree", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<a href=/>", ""])
def test_a_head_without_end_tag_ends_where_the_body_starts(start):
    page = page_text.Page(f"<html><head><meta charset=utf-8><title>Name</title>\n<style>p {{}}</style>{start}Some text")
    assert [text for _, text in page.blocks()] == ["Some text"]


def test_quality_on_held_out_labels(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(held_out())
    rows = quality_trees.quality_scores(spark, root).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_toxicity_gradients_and_odd_texts():
    weights = toxicity.new_weights()
    inputs = np.random.default_rng(0).normal(size=(3, 5, 6 * toxicity.HIDDEN)).astype(np.float32)
    real, trace = np.ones((3, 5), bool), []
    toxicity.read(weights, inputs, real, trace)
    slopes, _ = toxicity.learn_back(weights, trace, np.ones(3, np.float32))
    moved = [{**weights, "gates": weights["gates"] + step * np.eye(1, weights["gates"].size, 30).reshape(weights["gates"].shape)} for step in (0.01, -0.01)]
    change = (toxicity.read(moved[0], inputs, real).sum() - toxicity.read(moved[1], inputs, real).sum()) / 0.02
    assert np.isclose(change, slopes["gates"].ravel()[30], atol=1e-3)
    scores = toxicity.Scorer(weights).score(ODD)
    assert len(scores) == len(ODD) and ((scores > 0) & (scores < 1)).all()
