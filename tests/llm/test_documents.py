"""Filters, fingerprints, duplicates and archives on small made-up tables."""

from __future__ import annotations

import gzip
import random
import uuid

from qalake.llm import edit_fingerprints, language_id, line_dedup, near_duplicates, quality_rules, toxicity, warc
from qalake.session import checkpoint_dir


def _prose(source: random.Random, n: int) -> str:
    return " ".join("".join(source.choices(["ka", "ro", "mi", "ten", "su", "lo"], k=3)) for _ in range(n))


def test_near_duplicates_match_brute_force(make_docs):
    source = random.Random(6)
    texts = {}
    for family in range(6):
        words = _prose(source, 120).split()
        for copy in range(12):
            texts[len(texts)] = " ".join(words)
            words[source.randrange(len(words))] = f"new{family}x{copy}"
    sets = {i: set(near_duplicates.shingles(t, 3).tolist()) for i, t in texts.items()}
    component = dict.fromkeys(texts)
    for i in texts:
        component[i] = i
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    found = near_duplicates.group_near_duplicates(make_docs(texts), words_each=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == component


def test_odd_rows_survive_every_document_operator(odd_docs, no_docs, spark):
    rows = odd_docs.count()
    model = toxicity.fit(["you fool. fine day."] * 5 + ["fine day."] * 5, [1] * 5 + [0] * 5)
    network = language_id.fit(["the one and the other", "der eine und der andere"], ["en", "de"], steps=5)
    for docs, expected in ((odd_docs, rows), (no_docs, 0)):
        assert near_duplicates.group_near_duplicates(docs).count() == expected
        assert line_dedup.remove_repeated_lines(docs).count() == expected
        assert quality_rules.judge_documents(docs).count() == expected
        assert toxicity.score_texts(docs, model).count() == expected
        assert language_id.identify(docs, network).count() == expected
        assert edit_fingerprints.compare_with_edits(docs).count() == expected


def test_repeated_and_nearly_repeated_lines_go(make_docs):
    source = random.Random(8)
    line, other = _prose(source, 40), _prose(source, 40)
    edited = line.replace(line.split()[-1], "changed")
    docs = make_docs({1: f"{line}\n{other}", 2: f"{edited}\nfresh words of its own here\nyes", 3: f"{other}\nyes"})
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {1: f"{line}\n{other}", 2: "fresh words of its own here\nyes", 3: ""}


def test_lines_that_only_begin_alike_stay(make_docs):
    texts = {1: "https://www.a.org/x", 2: "https://www.b.org/y", 3: "2024-05-01T10:00:00", 4: "2024-05-01T23:59:58"}
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(make_docs(texts)).collect()}
    assert found == texts


def test_near_copies_are_found_among_lines_that_share_a_passage(make_docs):
    source = random.Random(12)
    passage = _prose(source, 40)
    lines = [f"{passage} {_prose(source, 25)}" for _ in range(30)]
    docs = make_docs(dict(enumerate(lines + [f"{line} more" for line in lines])))
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == dict(enumerate(lines + [""] * 30))


def test_a_family_of_near_copies_is_not_compared_pair_by_pair(make_docs, monkeypatch):
    """Copies of one line with changes of their own, so that many pairs of them are just too different."""
    source = random.Random(15)
    words = _prose(source, 60).split()
    copies = {0: " ".join(words)}
    for i in range(1, 300):
        changed = words.copy()
        for at in source.sample(range(60), 2):
            changed[at] = "".join(source.choices("abcdefgh", k=6))
        copies[i] = " ".join(changed)
    compared, confirmed = [], line_dedup._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(line_dedup, "_confirmed", counted)
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(make_docs(copies)).collect()}
    assert found == {0: copies[0]} | dict.fromkeys(range(1, 300), "")
    assert sum(compared) < 20 * len(copies), compared


def test_only_shingles_that_are_compared_are_moved(spark):
    sets = spark.createDataFrame([(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4]), (3, [1, 2, 3]), (4, [9])], "line_id long, set array<int>")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    near = line_dedup._confirmed(pairs, sets, 80)
    assert [tuple(r) for r in near.collect()] == [(1, 2)]
    assert "LeftSemi" in near._jdf.queryExecution().optimizedPlan().toString()


def test_short_lines_with_a_word_more_are_found(make_docs):
    source = random.Random(13)
    lines = [_prose(source, 4) for _ in range(30)]
    docs = make_docs(dict(enumerate(lines + [f"the {line}" for line in lines])))
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == dict(enumerate(lines + [""] * 30))


def test_surface_statistics():
    text = "a b c\na b c\n\nx # y"
    assert quality_rules.surface_statistics(text) == (9, 9, 1, 1, 6)


def test_edits_are_compared_with_the_next_document(make_docs):
    source = random.Random(9)
    texts = {i: _prose(source, 80) for i in (3, 10, 11, 40)}
    found = {r.doc_id: r for r in edit_fingerprints.compare_with_edits(make_docs(texts)).collect()}
    for key, following in ((3, 10), (10, 11), (11, 40), (40, 3)):
        text, n = texts[key], len(texts[key]) // 4
        assert found[key].edited_text == text[: len(text) - n] + texts[following][:n]
        assert found[key].near_edited > 0.5 > found[key].near_next


def test_archives_round_trip_and_salvage(spark):
    html = {5: "<p>same</p>", 2: "<p>same</p>", 7: "", 8: None, 9: "WARC/1.1\r\n\r\n\r\n é"}
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(pages, path)
    found = {r.record_id: r for r in warc.read_archives(spark, path, "part-*").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        "<urn:page:2>": ("response", None), "<urn:page:5>": ("revisit", "<urn:page:2>"),
        "<urn:page:7>": ("response", None), "<urn:page:8>": ("revisit", "<urn:page:7>"),
        "<urn:page:9>": ("response", None)}
    assert found["<urn:page:5>"].payload_bytes == len(html[5])

    # Deliberately damaged: the second of three members, then the second of three plain records.
    one, two, three = (warc._record(i, "", f"text {i}", None, "2024-01-01T00:00:00Z").encode() + b"\r\n\r\n" for i in (1, 2, 3))
    for parts in ([gzip.compress(p) for p in (one, two, three)], [one, two, three]):
        broken = bytearray(parts[1])
        broken[-8] ^= 0xFF
        kept = warc.salvage(parts[0] + bytes(broken) + parts[2])
        assert [r.headers["warc-record-id"] for r in kept.records] == ["<urn:page:1>", "<urn:page:3>"]
        assert kept.gaps == [(len(parts[0]), len(parts[0]) + len(parts[1]))]


def test_similar_lines_are_found_whatever_their_length(make_docs):
    """Pairs at a similarity of 0.8 to 0.9, by length; half of the long ones have no blank at all."""
    source = random.Random(14)

    def similarity(a: str, b: str) -> float:
        one, two = ({t.lower()[i : i + 10] for i in range(len(t) - 9)} for t in (a, b))
        return len(one & two) / len(one | two)

    pairs: list[tuple[int, str, str]] = []
    for size in (30, 80, 95, 110, 150, 400):
        for blanks in ("", "   "):
            wanted = len(pairs) + 40
            while len(pairs) < wanted:
                line = "".join(source.choices("abcdefghijklmnop" + blanks, k=size)).strip()
                cut = source.choice([len(line), source.randrange(len(line))])
                other = line[:cut] + "".join(source.choices("xyz", k=max(1, size // source.choice([8, 25])))) + line[cut:]
                if 0.8 <= similarity(line, other) <= 0.9:
                    pairs.append((size, line, other))
    docs = make_docs({i: t for i, t in enumerate(t for _, *pair in pairs for t in pair)})
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert all(texts[2 * i] == line for i, (_, line, _) in enumerate(pairs))
    found = {size: [texts[2 * i + 1] == "" for i, p in enumerate(pairs) if p[0] == size] for size, _, _ in pairs}
    assert min(sum(f) / len(f) for f in found.values()) >= 0.9, found


def test_columns_with_the_names_of_helpers_stay(spark):
    rows = [(1, "the same line\nx", 5, "a"), (2, "the same line", 6, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _row int, _removed string")
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert sorted(map(tuple, found)) == [rows[0], (2, "", 6, "b")]
