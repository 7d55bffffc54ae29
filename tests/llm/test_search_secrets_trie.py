"""Lexical search, secret scans and the conversation trie against plain-Python rules, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

from roadledger.llm import lexical_search, prefix_trie, queries, secret_scan
from roadledger.llm.common import with_package

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force_search(docs, items, count):
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    result = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * n_docs // n_words if c else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scores.append((-score, i))
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(result)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeÉ漢7", k=rng.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))).title() for _ in range(400)]
    docs = [*enumerate([*texts, *texts[:30], None, "", "--", "x" * 5000, " ".join(words * 40)])]
    items = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(12)] + [(20, None), (21, "unknownword"), (22, words[0] + " " + words[0])]
    frames = [with_package(spark).createDataFrame(rows, schema) for rows, schema in ((docs, "doc_id long, text string"), (items, "item_id long, text string"))]
    for tree_bytes, item_chars in ((8_000_000, 4_000_000), (3_000, 900)):
        monkeypatch.setattr(lexical_search, "TREE_BYTES", tree_bytes)
        monkeypatch.setattr(lexical_search, "ITEM_CHARS", item_chars)
        assert sorted(map(tuple, lexical_search.search_documents(*frames).collect())) == brute_force_search(docs, items, 20)


def test_search_of_empty_tables(spark):
    docs, items = (with_package(spark).createDataFrame([], schema) for schema in ("doc_id long, text string", "item_id long, text string"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(docs, items).count() == lexical_search.search_documents(docs, some).count() == 0


def test_secret_spans(spark):
    # Made-up credentials, and strings that look like them.
    rng = random.Random(3)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=44))
    texts = [None, "", "no secrets here", 'É漢 Password: "hunter22" then token=abc and secret=token:abcdefgh', "AKIA" + "Q7" * 8 + " AKIASHORT",
             "sum " + "0123456789abcdef" * 3 + " 0123456789abcdefABC", f"the key {key}, kept", "a supercalifragilisticexpialidocious word and 1234567890123456789",
             "/usr/local/share/applications/settings " + "ab" * 20, "api_key = " + key, "x" * 100_000 + " tokens: apikey=abcdef"]
    forms = {"assign": (r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
             "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    found = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        base = sorted((m.start(), number, m.end()) for number, (pattern, passes) in enumerate(forms.values()) for m in re.finditer(pattern, text or "") if passes(m))
        assert [tuple(s) for s in found[i].base] == base
        added = [tuple(s) for s in found[i].spans if s.kind == 3]
        assert sorted([*base, *added]) == [tuple(s) for s in found[i].spans]
        assert added == ([(8, 3, 52)] if i == 6 else [])
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Made-up credentials.
    texts = ["token = " + "0a1b" * 8, "AKIA" + "Q7" * 8 + " secret: abcdef, password=hunter22", "a1b2c3d4" * 4 + " " + "0f" * 12, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.found_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found] == [(1, 0, 1), (2, 1, 0), (0, 0, 2), (0, 0, 0)]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:0:40,hex:8:40").hexdigest()


def brute_force_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    built = {}
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 6
        built[conv] = turns.get(conv - conv % 100, [])[:h] + own[h:]
    members = defaultdict(list)
    for conv, said in sorted(built.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(conv)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in convs if len(built[c]) == len(node)).encode()).hexdigest()) for node, convs in members.items())


def test_trie_equals_brute_force(spark, monkeypatch):
    # Made-up chats: many begin alike, one is very long and is said again, some are cut short by what they take over.
    rng = random.Random(9)
    rows = [(conv, turn, rng.choice(["user", None]), rng.choice(["hi", "yes", None, "É?"])) for conv in range(40, 330) for turn in range(rng.randint(1, 5))]
    rows += [(conv, turn, "user", f"step {turn}") for conv in (400, 401, 402, 403) for turn in range(30 * (conv - 398))] + [(500, None, "user", "late"), (500, 0, "user", "b")]
    frame = with_package(spark).createDataFrame(rows, "conv_id long, turn int, role string, text string")
    monkeypatch.setattr(prefix_trie, "TURNS_TOGETHER", 16)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 8)
    expected = brute_force_trie(rows)
    for part_nodes in (100_000, 40):
        got = prefix_trie.prefix_trie(frame, part_nodes).fillna(-1, ["parent_conv_id"]).collect()
        assert sorted(map(tuple, got)) == expected
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
