"""Quality rules, line dedup, near duplicates and decontamination against direct versions."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

from tanaban.llm import decontaminate, line_dedup, quality_rules, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_stats(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside)


def test_word_statistics(spark, small, documents, odd_docs):
    got = quality_rules.document_quality_rules(spark, small).collect()
    texts = {r["doc_id"]: r["text"] for r in documents}
    assert len(got) == len(documents)
    for r in got:
        assert tuple(r)[1:6] == text_stats(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    odd = quality_rules.apply_rules(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    for r in odd:
        assert tuple(r[c] for c in got[0].__fields__[1:6]) == text_stats(r["text"])


def test_depleted_documents_are_rejected(spark):
    def page(i, shared):
        own = " ".join(f"own{i}x{j}" for j in range(60))
        return (i, f"{own}\n" + shared, "site")

    notice = " ".join(f"notice{j}" for j in range(400))
    rows = [page(i, notice) for i in range(12)] + [page(i, f"other {i}") for i in range(12, 30)]
    got = {r["doc_id"]: r["kept"] for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sum(got[i] for i in range(12)) == 1  # one page keeps the notice
    assert all(got[i] for i in range(12, 30))
    copies = spark.createDataFrame([(i, rows[0][1], "site") for i in range(40)], "doc_id long, text string, source string")
    assert all(r["kept"] for r in quality_rules.apply_rules(copies).collect())


def test_a_passage_is_frequent_on_sites_of_any_size(spark):
    passage = " ".join(f"passage{j}" for j in range(400))
    rows = []
    for site, size in (("small", 40), ("hot", 2000)):
        for i in range(size):
            own = " ".join(f"{site}{i}x{j}" for j in range(60))
            # short lines that few documents of a large site have in common
            short = "\n".join(f"a{i % 100}x{j} b{j} c{j} d{j}" for j in range(60)) if site == "hot" else "end"
            rows.append((len(rows), f"{own}\n{passage if i < 12 else short}", site))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for first in (0, 40):
        assert sorted(got[first + i]["n_shared_words"] for i in range(12)) == [0] + [400] * 11
        assert sum(got[first + i]["kept"] for i in range(12)) == 1
    assert all(got[i]["kept"] for i in [*range(12, 40), *range(52, 2040)])


def boilerplate(rows, max_ratio, min_pages):
    """Kept text by page, from the rule's definition."""
    pages = defaultdict(set)
    holders = defaultdict(set)
    for _, source, text in rows:
        if text is not None:
            pages[source].add(text)
            for line in text.split("\n"):
                holders[source, line.strip(" \t\r")].add(text)
    for i, source, text in rows:
        def lost(line):
            having = holders[source, line.strip(" \t\r")]
            often = len(having) >= min_pages and len(having) > max_ratio * len(pages[source])
            return line.strip(" \t\r") and often

        yield i, text if text is None else [(line, bool(lost(line))) for line in text.split("\n")]


def test_line_dedup(spark, small, documents, odd_docs, no_docs):
    rows = [(r["doc_id"], r["source"] if i % 3 else None, r["text"]) for i, r in enumerate(documents)]
    rows = [(i, None if s is None else "s", f"Home | About\n{t}\n page {i % 9}") for i, s, t in rows]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(df, max_ratio=0.1, min_pages=5).collect()}
    owners = Counter()
    for i, lines in boilerplate(rows, 0.1, 5):
        text = got[i]["text"].split("\n")
        kept = [line for line, lost in lines if not lost]
        if text != kept:  # the one page of the site that keeps a frequent line
            assert set(kept) < set(text) and got[i]["n_dropped_lines"] < sum(lost for _, lost in lines)
            owners.update(set(text) - set(kept))
    assert owners["Home | About"] == 2
    odd = line_dedup.drop_boilerplate(odd_docs)
    assert sorted(map(str, odd.select(odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert line_dedup.drop_boilerplate(no_docs).count() == 0


def test_menus_of_small_sites_are_dropped(spark):
    menu = "Home | About | Contact"
    rows = [(i, "small", f"{menu}\nonly on page {i}") for i in range(9)] + [(9, "single", f"{menu}\nall there is")]
    got = {r["doc_id"]: r["text"].split("\n") for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert sum(menu in got[i] for i in range(9)) == 1
    assert all(f"only on page {i}" in got[i] for i in range(9))
    assert got[9] == [menu, "all there is"]


def test_one_row_keeps_a_line_of_many_copies(spark):
    menu = "Home | About | Contact"
    for same_id in (True, False):
        # every page has 20 copies, so the one that keeps the menu has them too
        rows = [(i if same_id else 100 * i + k, "s", f"{menu}\nonly on page {i}") for i in range(12) for k in range(20)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
        got = line_dedup.drop_boilerplate(docs).collect()
        assert len(got) == 240 and sum(menu in r["text"] for r in got) == 1
        assert sum(r["n_dropped_lines"] for r in got) == 239


def fingerprint(text):
    words = [w.encode() for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """The smallest position reachable from each, by comparing all pairs."""
    label = list(range(len(prints)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                label[b] = a
    return [top(i) for i in range(len(prints))]


def test_near_duplicates(spark, small, documents):
    got = sorted(simhash.document_near_duplicates(spark, small).collect())
    docs = sorted(documents)
    prints = [fingerprint(r["text"]) for r in docs]
    assert [r["fingerprint"] for r in got] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in got] == [docs[i]["doc_id"] for i in components(prints, 2)]


def test_dense_groups_and_split_tiles(spark):
    import random

    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    prints = {c for c in centres}
    for c in centres:
        for _ in range(120):
            p = c
            for b in random.sample(range(64), random.randint(1, 4)):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    table = spark.createDataFrame(signed, "_fp long")
    expected = components(prints, 2)
    from tanaban.llm.components import connected_components

    for tile_rows in (8192, 7):
        links = simhash.linked_fingerprints(table, 2, tile_rows)
        roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
        groups = defaultdict(set)
        for (fp,), i in zip(signed, expected):
            groups[roots.get(fp, fp)].add(i)
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(expected))


def test_one_of_each_group_stays(spark, odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r["component_id"] for r in got})
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in got}
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_one_of_each_group(no_docs).count() == 0


def contamination(text, items, window):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = low(text), set(), set()
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[w].append(i)
    for item, t in items:
        w = low(t)
        for run in {tuple(w[i : i + window]) for i in range(max(1, len(w) - window + 1))} - {()}:
            for i in places[run[0]]:
                if tuple(words[i : i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination(spark, small, documents):
    items = [tuple(r) for r in spark.read.parquet(f"{small}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in documents}
    got = decontaminate.document_contamination(spark, small).collect()
    assert len(got) == len(documents) and any(r["contaminated"] for r in got)
    for r in got:
        assert tuple(r)[1:6] == contamination(texts[r["doc_id"]], items, 10)


def test_contamination_of_odd_rows_in_several_passes(spark, odd_docs, no_docs):
    items = [(1, "One!"), (1, "One!"), (2, None), (3, ""), (None, "The same — 東京"), (10, "Same words, same words? " * 9), (2, "word3 and thing21 word4")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (1000, 2):
        got = decontaminate.find_benchmark(odd_docs, benchmark, window=4, max_patterns=most).collect()
        assert len(got) == odd_docs.count()
        for r in got:
            expected = contamination(r["text"], [i for i in items if i[0] is not None], 4)
            if "東京" in (r["text"] or ""):
                assert r["n_hit"] == 4 and r["items"] == []
                h = r["hits"][0]
                assert r["text"][h["start"] : h["end"]] == "the same — 東京"
            else:
                assert (r["n_words"], r["n_hit"], len(r["items"])) == expected[:3]
    nothing = benchmark.limit(0)
    assert not any(r["contaminated"] for r in decontaminate.find_benchmark(odd_docs, nothing).collect())
    assert decontaminate.find_benchmark(no_docs, benchmark).count() == 0
