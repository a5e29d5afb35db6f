"""Operators on documents against brute force, on small rows that include odd ones.

All texts, credentials and corruptions here are made up for the tests.
"""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import (jaccard_join, licenses, mixing, packing, permutation_index, quality, secrets, site_style_tree,
                         substring_dedup, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts() -> list:
    """Random texts, exact and near copies, shared passages, and odd rows."""
    draw = Random(3)
    words = [a + b for a in "ka lo mi ru te sa é ß".split() for b in "na po ri du xe vo".split()]
    some = lambda n: " ".join(draw.choices(words, k=n))
    passage = some(30)
    rows = [some(draw.randint(1, 120)) for _ in range(60)]
    rows += [f"{some(40)} {passage} {some(15)}" for _ in range(12)]
    for text in rows[:15] + rows[-5:]:
        for changes in (0, 1, 2, 4):
            own = text.split(" ")
            for _ in range(changes):
                own[draw.randrange(len(own))] = draw.choice(words)
            rows.append(" ".join(own))
    rows += [None, "", "  \t\n", "one", "One", "one two three four", "a b a b a b a b a b a b a b a b a b a b a b a b a b",
             "x" * 5000, some(9000), "line\nline\nline\n\n"]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, text, f"s{i % 3}" if i % 11 else None, "en" if i % 4 else "fr", 0, "clash")
            for i, text in enumerate(texts())]
    kinds = "doc_id long, text string, source string, lang string, n_chars long, size string"
    return spark.createDataFrame(rows, kinds).repartition(5)


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def read(docs):
    return sorted((r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect())


@pytest.mark.parametrize("cell", [jaccard_join.CELL_SHINGLES, 300])
def test_near_duplicates_match_all_pairs(docs, cell):
    sets = {}
    for doc, text in read(docs):
        words = WORD.findall(text.translate(LOWER))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    expected = {doc: (len(own), label[doc]) for doc, own in sets.items()}
    assert by_id(jaccard_join.near_duplicates(docs, cell), "n_shingles", "component_id") == expected
    assert len(links) > 30


def test_repeated_runs_of_words_are_cut(docs):
    seen, expected = set(), {}
    for doc, text in read(docs):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i:i + 20])
            if run in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(run)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected[doc] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    found = substring_dedup.without_repeats(docs)
    assert by_id(found, "n_words", "n_removed", "kept_sha256", "kept_text") == expected
    assert sum(e[1] for e in expected.values()) > 500


def test_an_id_with_texts_of_different_length(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, "x " * 5 + " ".join(words)), (2, "short one"), (2, None)]
    found = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in found) == [(1, 60, 0), (2, 0, 0), (2, 2, 0), (2, 65, 60)]


def test_statistics_match_a_plain_count(docs):
    expected = {}
    for doc, text in read(docs):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        expected[doc] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                         len(lines) - len(set(lines)), len(repeated))
    assert by_id(quality.statistics(docs), *quality.STATISTICS[:5]) == expected


def test_more_junk_never_raises_the_quality_score():
    draw = np.random.default_rng(1)
    rows = draw.random((600, 7))
    good = (rows[:, 2] + rows[:, 4] + 0.3 * draw.random(600) < 1).astype(float)
    trees = quality.boost(rows, good, quality.MONOTONE)
    assert ((trees.score(rows) >= 0.5) == good).mean() > 0.9
    for k in np.flatnonzero(quality.MONOTONE < 0):
        worse = rows.copy()
        worse[:, k] += draw.random(600)
        assert (trees.score(worse) <= trees.score(rows) + 1e-12).all()


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(vocabulary)
    sizes = {doc: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for doc, text in read(docs)}
    pieces = packing.pack(docs, vocabulary, length=512).collect()
    held, covered = defaultdict(list), defaultdict(list)
    for p in pieces:
        held[p["sequence_id"]].append((p["offset"], p["length"]))
        covered[p["doc_id"]].append((p["start"], p["length"]))
    for spans in (*held.values(), *covered.values()):
        ends = 0
        for start, size in sorted(spans):
            assert start == ends
            ends += size
    assert all(sum(size for _, size in spans) <= 512 for spans in held.values())
    assert {doc: sum(size for _, size in spans) for doc, spans in covered.items()} == sizes
    assert len(held) <= -(-sum(sizes.values()) // 512) + 1


def test_token_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer, ids, draw = Tokenizer.from_file(vocabulary), packing.Ids(vocabulary), Random(5)
    odd = ["It's <|endoftext|> <|ENDOFTEXT|>, a... (b)!? 3.14 İ! é… ½,", "", "DON'T 's 's. l'été"]
    odd += ["".join(draw.choices("aB'é.,!?-_ \t1²…́ß<|>İ漢 s", k=25)) for _ in range(2000)]
    for text in odd:
        found = np.frombuffer(ids(text.encode()), "<u4").tolist()
        assert found == tokenizer.encode(text, add_special_tokens=False).ids + [packing.END], text


def test_secrets_of_base_patterns_and_inferred_formats(spark):
    made_up = "ghp_" + "a1B2c3D4e5F6" * 3
    rows = [(1, f'é token = "abcdef" PASSWD:short {made_up} AKIA{"Q7" * 8} {"0a" * 12} ſecret=abcdefgh'), (2, None),
            (3, "plain words, longwordswithoutanyformatatall and password: x1"), (4, "")]
    found = by_id(secrets.scan(spark.createDataFrame(rows, "doc_id long, text string")),
                  "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    base = "assign:2:17,access:73:93,hex:94:118"
    assert found[1] == (1, 1, 1, hashlib.sha256(base.encode()).hexdigest(), base.replace(",a", ",github:32:72,a"))
    empty = hashlib.sha256(b"").hexdigest()
    assert found[2] == found[3] == found[4] == (0, 0, 0, empty, "")
    masked = secrets.mask(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert made_up not in masked[0]["text"] and masked[1]["text"] is None and masked[2]["text"] == rows[2][1]


def test_secrets_in_assignments_urls_and_paths():
    # All credentials are made up for this test.
    github, google, chat = "ghp_" + "a1B2c3D4e5F6" * 3, "AIza" + "Sy4Kd-9_Qz7" * 3 + "Lm", "xoxb-" + "12ab34CD" * 6
    automata = secrets._published()
    for kind, secret, text in [("github", github, "GH_PAT={}"), ("google", google, "https://maps.example/api?key={}&v=3"),
                               ("chat", chat, "https://chat.example/hooks/{}/send"), ("github", github, "https://{}@git.example/a"),
                               ("github", github, "see /srv/keys/{}.txt"), ("github", github, f"/{'0a' * 12}/{{}}.")]:
        low = text.format(secret).index(secret)
        assert (kind, low, low + len(secret)) in secrets.find_secrets(text.format(secret), automata), text
    both = secrets.find_secrets(f"/a/{github}/{chat}", automata)
    assert [kind for kind, _, _ in both] == ["github", "chat"]
    assert secrets.find_secrets("https://example.org/some/longer/path/without/any=credential/at/all", automata) == []


def test_nearly_all_new_credentials_of_known_formats_are_found():
    # All credentials are made up for this test, from another seed than those learnt from.
    automata, draw = secrets._published(), Random(99)
    for kind, (start, size, letters) in secrets.FORMATS.items():
        fresh = [start + "".join(draw.choices(letters, k=size)) for _ in range(500)]
        found = [any(k == kind and text[a:b].startswith(start) and b - a >= 0.9 * len(text) for k, a, b in spans)
                 or any(k in secrets.BASE for k, _, _ in spans)
                 for text, spans in ((text, secrets.find_secrets(text, automata)) for text in fresh)]
        assert np.mean(found) >= 0.99, (kind, np.mean(found))
    for text in ("ghp_", "npm_install_the_package_again", "glpat-", "github_pat_", "eyJ", "sk_live_", "gho_st_stories_for_all_people"):
        assert secrets.find_secrets(f"see {text} here", automata) == [], text


def test_toxic_words_are_learnt_from_document_labels(spark):
    draw = Random(2)
    words = [a + b for a in "ka lo mi ru te sa ne".split() for b in "na po ri du xe vo li".split()]
    rows = []
    for i in range(800):
        own, toxic = draw.choices(words, k=draw.randint(10, 60)), i % 4 == 0
        if toxic:
            own[draw.randrange(len(own))] = draw.choice(["grobian", "lumpazi", "knilchen"])
        rows.append((i, " ".join(own), int(toxic)))
    rows += [(900, None, 0), (901, "", 0), (902, "\n\n", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held_out = {r[0] for r in table.filter(~toxicity.in_training()).select("doc_id").collect()}
    scores = by_id(toxicity.score(table.select("doc_id", "text"), toxicity.learn(table.drop("toxic"), table)), "score")
    right = [(scores[i][0] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows if i in held_out]
    assert len(scores) == len(rows) and len(right) > 150 and np.mean(right) > 0.97
    none = toxicity.learn(table.drop("toxic").limit(0), table.limit(0))
    assert {s < toxicity.THRESHOLD for (s,) in by_id(toxicity.score(table, none), "score").values()} == {True}


def test_toxic_words_are_found_in_long_documents(spark):
    draw = Random(3)
    words = [a + b + c for a in "ka lo mi ru te sa ne".split() for b in "na po ri du xe vo li".split() for c in ["", "s", "t"]]
    rows = []
    for i in range(160):
        own, toxic = draw.choices(words, k=4500), i % 3 == 0
        for _ in range(3 * toxic):
            own[draw.randrange(len(own))] = draw.choice(["grobian", "lumpazi"])
        text = " ".join(w + "\n" * (k % 40 == 39) for k, w in enumerate(own))
        rows.append((i, text if i % 2 else text.replace("\n", " "), int(toxic)))
    assert min(len(text) for _, text, _ in rows) > 20_000
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    held_out = {r[0] for r in table.filter(~toxicity.in_training()).select("doc_id").collect()}
    scores = by_id(toxicity.score(table.select("doc_id", "text"), toxicity.learn(table.drop("toxic"), table)), "score")
    right = [(scores[i][0] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows if i in held_out]
    assert len(right) > 30 and np.mean(right) > 0.95


def test_license_notices_are_found_with_changed_words(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    rows = [(1, f"é {notice}."), (2, "LICENSED under the Apache License -- new release 2.0"), (3, None), (4, "under the sun")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string"), coverage=0.7).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "Apache-2.0"), (2, "Apache-2.0")}
    first = next(r for r in found if r["doc_id"] == 1)
    assert (first["start"], first["end"], first["coverage"]) == (2, 2 + len(notice), 1.0)


def test_identifiers_and_short_notices_name_their_license(spark):
    known = {f"// SPDX-License-Identifier: {name}\nint main() {{}}": f"{name}-identifier" for name in licenses.IDENTIFIERS}
    known |= {"the code is MIT licensed, enjoy": "MIT-short", "under a BSD-style license that": "BSD-style",
              "released as GNU GPL v3 software": "GPL-3.0-short", "released as GNU LGPL v3 software": "LGPL-3.0-short",
              "made available under the terms of the Eclipse Public License v2.0": None,
              "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which": "EPL-2.0",
              "SPDX-License-Identifier: Unheard-2.0": None, "is GPL licensed": None, "a GNU make v3 file": None}
    rows = list(enumerate(known))
    found = {i: [] for i, _ in rows}
    for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].append(r["license"])
    assert {text: found[i] for i, text in rows} == {text: [name] if name else [] for text, name in known.items()}


def test_licenses_are_told_from_their_siblings(spark):
    gnu, cc = "This work is licensed under the GNU {}", "This work is licensed under a Creative Commons Attribution{} License"
    whole = {name: text for name, text in licenses.published().items() if name.endswith("-text")}
    expected = {"All rights reserved.": ["All-rights-reserved"], gnu.format("General Public License, version 2"): ["GPL-2.0"],
                gnu.format("General Public License, version 7"): [], gnu.format("Lesser General Public License, version 3"): ["LGPL-3.0"],
                cc.format("-NonCommercial 4.0 International"): ["CC-BY-NC-4.0-notice"],
                cc.format(" 4.0 International"): ["CC-BY-4.0-notice"], whole["MIT-text"][:300]: []}
    expected |= {f"Some words before. {text} And after.": [name] for name, text in whole.items()}
    expected[f"{whole['MIT-text']} {whole['BSD-2-Clause-text']} {whole['MIT-text']}"] = ["BSD-2-Clause-text", "MIT-text", "MIT-text"]
    rows = list(enumerate(expected))
    found = defaultdict(list)
    for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].append(r["license"])
    assert {text[:90]: sorted(found[i]) for i, text in rows} == {text[:90]: names for text, names in expected.items()}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>t</title><style>p{}</style></head><body><header>Top</header><nav><a href=/>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><p>One <b>t</b>wo<br>three<p>fo ur"
            "<script>var x='</p>'</script><div class=\"ad\">Buy</div><form>Name</form><ul><li>x<li>y</ul></article>"
            "<section id=comments><p>First!</p></section><footer>&copy; me</footer></body></html>")
    plain = "<div><p>Some text {0} of its own</p></div><div class='x'><p>Same on every page</p></div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "no address", ""), (4, "http://a.example/2", "a < b")]
    rows += [(10 + i, f"http://b.example/{i}", plain.format(i)) for i in range(20)]
    found = {r["page_id"]: r for r in site_style_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == "A & B One two three fo ur x y" and found[1]["n_chars"] == 29
    assert (found[2]["text"], found[3]["text"], found[4]["text"]) == ("", "", "a < b")
    assert found[12]["text"] == "Some text 2 of its own" and len(found) == len(rows)


def test_main_text_does_not_hang_on_article_tags(spark):
    pages = ["<div class=content><p>Main text {0}</p></div><aside><article>Teaser {0}</article></aside>",
             "<div class=content><p>Main text {0}</p></div><article class=teaser>Next {0}</article>",
             "<article><p>Main text {0}</p></article><article class=comment>First {0}!</article>",
             "<article><p>Main text {0}</p><div class=byline><i>Written by our staff</i></div></article>",
             "<main class=has-sidebar><p>Main text {0}</p></main>"]
    rows = [(100 * k + i, f"http://{k}.example/{i}", page.format(i)) for k, page in enumerate(pages) for i in range(20)]
    rows += [(1000 + i, f"http://3.example/?from={i}", pages[3].format(7)) for i in range(300)]  # one article, many addresses
    found = {r["page_id"]: r["text"] for r in site_style_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[100 * k + 5] for k in range(5)] == ["Main text 5", "Main text 5 Next 5", *["Main text 5"] * 3]
    assert found[1000] == "Main text 7"


def texts_of(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in site_style_tree.main_text(pages).collect()}


def test_menus_that_vary_a_little_go_without_telling_names(spark):
    draw = Random(12)
    words = [a + b for a in "ka lo mi ru te sa ne".split() for b in "na po ri du xe vo li".split()]
    rows, expected = [], {}
    for i in range(60):
        title, body = " ".join(draw.choices(words, k=4)), " ".join(draw.choices(words, k=80))
        menu = "".join(f"<li><a href='/{name}'>{name}</a></li>" for name in ("Home", "World", "Sport", "Money", words[i % 49]))
        rows.append((i, f"http://news.example/{i}",
                     f"<div class=x1><ul>{menu}</ul></div><div class=x2><h1>{title}</h1><div>{body}</div></div>"
                     f"<div class=x3><p>Copyright Example News Ltd, all rights reserved, served in {i} ms</p></div>"))
        expected[i] = f"{title} {body}"
    assert texts_of(spark, rows) == expected


def test_only_whole_class_names_count_and_articles_stay_whole(spark):
    pages = ["<div id=content class=no-sidebar><article><p>Text {0}</p></article></div>",
             "<article><header class=entry-header><h1>Title {0}</h1></header><p>Text {0}</p></article>",
             "<article><p>Text {0}</p><section class=related-work><p>Others {0}</p></section><math><mi>x{0}</mi></math></article>",
             "<div class=widget><article><p>Text {0}</p></article></div><div class=comments><p>Mine {0}</p></div>",
             "<article><p>Text {0}</p></article><div class=site-footer>Call {0}</div><div class='related-posts'>More {0}</div>",
             "<p>Text {0} <a href=/x>and <div>block</a> end {0}</div>"]
    rows = [(100 * k + i, f"http://{k}.example/{i}", page.format(i)) for k, page in enumerate(pages) for i in range(20)]
    found = texts_of(spark, rows)
    assert [found[100 * k + 5] for k in range(6)] == ["Text 5", "Title 5 Text 5", "Text 5 Others 5 x5", "Text 5", "Text 5",
                                                    "Text 5 and block end 5"]


@pytest.mark.parametrize("parts", [1, 7])
def test_all_words_of_a_place_count(spark, monkeypatch, parts):
    """Counts equal a plain count over all pairs of words, however many parts they are dealt over."""
    monkeypatch.setattr(site_style_tree, "PARTS", parts)
    draw = Random(8)
    words = [a + b for a in "ka lo mi ru te".split() for b in "na po ri du".split()]
    rows = [(k % 3, f"<p>{' '.join(draw.choices(words, k=draw.randint(2, 90)))}</p><ul><li>Home</ul>") for k in range(60)]
    things, pages = defaultdict(Counter), Counter()
    for host, html in set(rows):
        text = re.search("<p>(.*)</p>", html)[1].split()
        for site in (host, None):
            things[site, "/p"].update({"looks", *zip(text, text[1:])})
            pages[site, "/p"] += 1
    found = {(r["host"], r["place"]): r for r in site_style_tree.styles(
        spark.createDataFrame(rows + rows[:20], "host long, html string")).collect()}
    for key, counts in things.items():
        assert (found[key]["pages"], found[key]["things"]) == (pages[key], sum(counts.values()))
        assert found[key]["logs"] == pytest.approx(sum(n * np.log(n) for n in counts.values()))


@pytest.mark.parametrize("least", [0, 2**40])
def test_rows_are_counted_whatever_their_size(least):
    rows = [(least + k % 3, 2**32 - 1 - k % 4) for k in range(30)]
    found = site_style_tree._distinct(*np.array(rows).T)
    assert list(zip(*(column.tolist() for column in found))) == [(*row, n) for row, n in sorted(Counter(rows).items())]


def test_a_few_common_words_do_not_hide_an_article(spark):
    """Whichever words the articles of a site share, and whatever their checksums, most of their text is their own."""
    pairs = (f"{a}{b} {c}{d}" for a in "bdfgklmnprst" for b in "aeiouy" for c in "bdfgklmnprst" for d in "aeiouy")
    shared = "<br>".join(sorted(pairs, key=lambda pair: zlib.crc32(pair.encode()))[:8])
    rows = [(i, f"http://a.example/{i}", f"<div><p>{shared}<br>{' '.join(f'w{i}x{k}' for k in range(60))}</p></div>"
                                         f"<div class=x><b>number {i} of this site</b></div>") for i in range(20)]
    assert "w7x1 w7x2" in texts_of(spark, rows)[7]


@pytest.mark.parametrize("part", ["<a ", "<a>", "<a></b>", "<div><b>", "<!x", "<p><a>", "<a x='", '<a "', "<script>", "</p", "<li>x"])
def test_broken_markup_takes_linear_time(part):
    import time

    start = time.monotonic()
    page = site_style_tree.parse(part * (1_000_000 // len(part)))
    site_style_tree.holds(page)
    site_style_tree.extract(page, set())
    assert time.monotonic() - start < 20


def test_no_pages_have_no_text(spark):
    assert texts_of(spark, []) == {}


def test_neighbours_match_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(700, 16)).round(3)
    vectors[200:260] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15), (1060, [None] + [1.0] * 15), (1080, [])]
    found = permutation_index.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    got = defaultdict(dict)
    for r in found:
        got[r["query_id"]][r["rank"]] = r["vec_id"]
    hits = 0
    for q in range(0, 700, 20):
        order = sorted((i for i in range(700) if i != q), key=lambda i: (-round(float((vectors[i] * vectors[q]).sum()), 9), i))
        assert sorted(got[q]) == list(range(1, 21))
        hits += len(set(order[:20]) & set(got[q].values()))
    assert len(got) == 35 and hits >= 0.9 * 35 * 20
    assert permutation_index.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_neighbours_come_from_every_block_of_the_index(spark):
    # 8,000 vectors in four blocks; a query's inner products are computed for less than half of each.
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in permutation_index.nearest(rows, every=100, block=2000, group=30).collect():
        found[r["query_id"]].add(r["vec_id"])
    assert permutation_index.SPARE + permutation_index.RERANKED * 2100 < 900
    want = {q: set(np.argsort(-(vectors @ vectors[q]))[1:21]) for q in range(0, 8000, 100)}
    assert set(found) == set(want) and sum(len(found[q] & want[q]) for q in want) >= 0.9 * 20 * len(want)


def test_mix_reaches_shares(docs):
    tokens = np.array([900.0, 300, 300, 500])
    margins, wanted = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.6, 0.4])]
    fitted = mixing.rake(tokens, margins, wanted, part=0.5)
    for own, shares in zip(margins, wanted):
        assert np.allclose(np.bincount(own, fitted) / fitted.sum(), shares, atol=1e-6)
    assert (fitted <= tokens).all()
    mixed = by_id(mixing.mix(docs), "n_tokens", "probability", "kept")
    assert len(mixed) == docs.count() and all(0 < p <= 1 for _, p, _ in mixed.values())
    kept = {doc for doc, (_, _, k) in mixed.items() if k}
    assert {r["doc_id"] for r in mixing.sampled(docs).select("doc_id").collect()} == kept
    assert all(k for n, _, k in mixed.values() if n == 0)


def test_each_of_many_sources_has_its_own_share(spark):
    rows = [(i, "one two three four", f"s{i % 500}", "en", "topic0", 100, 0.5) for i in range(1000)]
    rows += [(1000 + i, "", "large", "en", "topic0", 100, 0.5) for i in range(1000)]
    tagged = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string, n_tokens long, draw double")
    rates = {r["s"]: r["rate"] for r in mixing.fit(tagged).collect()}
    large = rates.pop("large")
    assert len(rates) == 500 and max(rates.values()) - min(rates.values()) < 1e-6 and large < min(rates.values())


def test_topic_centres_settle_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SAMPLE", 16)
    draw = Random(8)
    kinds = [[f"{a}{k}" for a in "ka lo mi ru te sa".split()] for k in range(2)]
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=40)), "s", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    centres = mixing.find_topics(docs)
    profiles = mixing.word_profiles(pa.array([r[1] for r in rows]))[0]
    nearest = (profiles @ centres.T).argmax(axis=1)
    spread = [profiles[nearest == k].mean(axis=0) for k in np.unique(nearest)]
    assert all(m @ centres[k] / np.linalg.norm(m) > 0.999 for k, m in zip(np.unique(nearest), spread))
    assert np.array_equal(centres, mixing.find_topics(docs.repartition(7)))


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vocabulary = packing.default_vocabulary()
    for found in (jaccard_join.near_duplicates(none), substring_dedup.without_repeats(none), packing.pack(none, vocabulary),
                  secrets.scan(none), mixing.mix(none), licenses.scan(none), quality.judge(none, labels),
                  toxicity.score(none, toxicity.learn(none, labels))):
        assert found.count() == 0
