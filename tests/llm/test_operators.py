"""Corpus operators against brute force on small tables with odd rows; all texts are made up."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from tillroll.llm import bpe, chat, components, lines, mixing, near_duplicates, packing, quality_rules, resampling, top_k, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, version string, bitmap string"


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, copies, near copies, shared lines, empty, null and long ones."""
    rng = random.Random(3)
    shared = "This footer stands under many pages."
    out = ["\n".join(prose(rng, rng.randrange(1, 30)) for _ in range(rng.randrange(1, 6))) for _ in range(60)]
    out += [f"{text}\n{shared}" for text in out[:8]] + ["  " + shared.upper() + "\t", out[3], out[3]]
    base = prose(rng, 200).split()
    for _ in range(12):
        edited = list(base)
        for _ in range(rng.randrange(1, 5)):
            edited[rng.randrange(200)] = "edited"
        out.append(" ".join(edited))
    return [*out, "", None, " \n\t", "one", "One two", prose(rng, 30_000), "ab ab " * 40, "Ünï 漢字 🙂 #$%\r\n\x0b x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "é"][i % 4], "extra", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def test_top_k(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 2]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (0, rows[0][1]), (None, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, v string")
    vectors = top_k.whole_components(table)
    got = defaultdict(list)
    for r in sorted(top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, block=70, query_block=2).collect(), key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    assert set(got) == {0, 50, 100, 150, 200, 250}
    for query, found in got.items():
        scores = [(i, sum(a * b for a, b in zip(v, whole[query]))) for i, v in whole.items() if i != query]
        assert found == sorted(scores, key=lambda s: (-s[1], s[0]))[:5]
    assert top_k.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_tokens_round_trip(docs, texts, tokens):
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in bpe.token_digests(docs, tokens).collect():
        text = texts[r.doc_id] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_ends_in_token_ids(spark, docs, texts, tokens):
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = corpus_pipeline.encode_tokens(spark, docs, "").collect()
    assert {r.doc_id: (r.ids, r.text) for r in rows} == {i: (reference.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts)}


def test_packing_is_lossless(docs, texts, tokens):
    encoder = bpe.loaded(bpe.piece_model(tokens))
    found = defaultdict(dict)
    rows = packing.pack_tokens(docs, tokens, capacity=512).collect()
    for r in rows:
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 512 and r.cu_seqlens[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc][start] = ids[a:b]
            assert list(positions[a:b]) == list(range(b - a))
    for i, text in enumerate(texts):
        whole = np.frombuffer(encoder.encode_all([text or ""])[0], "<u4")
        assert np.array_equal(np.concatenate([found[i][s] for s in sorted(found[i])] or [whole[:0]]), whole)
    assert len({r.pack_id for r in rows}) == len(rows)


def test_best_fit_takes_the_tightest_row():
    lengths = [random.Random(i).randrange(1, 65) for i in range(500)]
    rooms, count = [], 0
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        else:
            count += 1
        rooms.append((min(fits) if fits else 64) - n)
    rows = packing.best_fit(lengths, 64)
    assert len(rows) == count and sorted(itertools.chain(*rows)) == list(range(500))
    assert all(sum(lengths[i] for i in row) <= 64 for row in rows)


def test_shared_lines(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 20:
                holders[key(line)].add(i)
    bitmaps = {r.doc_id: r.bitmap for r in lines.keep_bitmaps(docs).collect()}
    for i, text in enumerate(texts):
        split = (text or "").split("\n")
        want = [line for line in split if len(holders[key(line)]) < 3 or i == max(holders[key(line)])]
        assert lines.kept_text(text or "", bitmaps.get(i)) == ("\n".join(want), len(split), len(split) - len(want))
    cleaned = lines.without_shared_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.where("text is null").count() == 1


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = [w.encode().lower() for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    got = near_duplicates.near_duplicates(docs, near_duplicates.Likeness(3, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(got) == len(texts) and max(Counter(component.values()).values()) > 5


def test_blocks_find_links_across(monkeypatch, docs):
    whole = near_duplicates.near_duplicates(docs).select("doc_id", "component_id").collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert sorted(near_duplicates.near_duplicates(docs).select("doc_id", "component_id").collect()) == sorted(whole)


def test_components_of_a_long_path(spark):
    order = random.Random(2).sample(range(200), 200)
    edges = list(zip(order, order[1:])) + [(500, 501), (501, 500), (7, 7)]
    got = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_source_mix(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r["size"]
    own = {s: sum(r["size"] for r in found) for s, found in by_source.items()}
    weights = dict(zip(["a", "b", "é", None], [1, 2, 3, 1]))
    target, free, left = {}, set(own), sum(own.values())
    while free:
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 3 * own[s]}
        target |= {s: 3 * own[s] for s in full} if full else share
        left -= sum(3 * own[s] for s in full)
        free = free - full if full else set()
    for s, found in by_source.items():
        assert found[0].target == pytest.approx(target[s])
        assert all(r.taken % max(1, r["size"]) == 0 for r in found)
    # sources end at a document border; one source of this table holds a text of half its words
    assert abs(sum(r.taken for r in rows) - sum(sizes.values())) <= max(sizes.values()) / 2
    mixed = defaultdict(int)
    for r in mixing.mixed_documents(docs).collect():
        assert texts[r.doc_id] == r.text
        mixed[r.doc_id] += len(WORD.findall(r.text))
    assert mixed == {r.doc_id: r.taken for r in rows if r.taken}


def test_mix_keeps_documents_whole(spark):
    """Sources end next to their targets, whole documents only, those without an id or with a repeated one too."""
    rng = random.Random(9)
    rows = [(i, prose(rng, rng.randrange(1, 40)), "abc"[min(2, rng.randrange(5))]) for i in range(600)]
    rows += [(None, "no id here", "a"), (None, "nor is there one here", None), (7, "another text of a known id", "b"), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r.doc_id, r.text) for r in mixing.mixed_documents(table).collect()} <= {(i, t) for i, t, _ in rows}
    found = mixing.mix(table).collect()
    assert len(found) == len(rows)
    taken, targets = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - target) < 80 for s, target in targets.items()) and set(targets) == {"a", "b", "c", None}
    assert sum(r.taken for r in found if r.doc_id is None) > 0 and len({r.taken for r in found if (r.doc_id, r["size"]) == (5, len(rows[5][1].split()))}) == 1


def test_quality_rules(docs, texts):
    for r in quality_rules.judge(docs.withColumnRenamed("source", "host")).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        full = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(full) - len(set(full)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_boilerplate_depletes_a_document(spark):
    rng = random.Random(8)
    footer = " ".join(f"right{i}" for i in range(40))
    rows = [(i, "h", f"{prose(rng, 60)}\n{footer}") for i in range(30)] + [(30, "h", footer + "\nbye"), (31, "h", footer + "\nbye")]
    rows += [(i, "h", prose(random.Random(0), 50)) for i in range(32, 60)]  # copies of one text are no boilerplate
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()}
    assert got[30].left < 0.2 and not got[30].kept
    assert all(got[i].kept for i in range(30)) and all(got[i].kept for i in range(32, 60))


def test_pages_of_boilerplate_go(spark):
    shared = "\n".join(f"menu{i} entry{i} of the shop" for i in range(40))
    rows = [(i, "h", f"{shared}\npage{i}") for i in range(200)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()
    assert len(got) == 200 and not any(r.kept or r.base_failed for r in got)


def cheapest(roles):
    """The least repair cost by trying every sequence of states."""
    best = {chat.START: 0}
    for role in roles:
        steps = chat.STEPS[role if role in chat.STEPS else None]
        best = {b: min(best[a] + c for (a, to), (c, _, _) in steps.items() if to == b and a in best)
                for b in chat.STATES[1:] if any(to == b and a in best for a, to in steps)}
    return min(c + chat.end_cost(s) for s, c in best.items())


def test_chat_repair(spark):
    rng = random.Random(4)
    kinds = ["system", "user", "assistant", None, "tool"]
    talks = {i: [rng.choice(kinds) for _ in range(rng.randrange(1, 7))] for i in range(40)} | {40: [rng.choice(kinds) for _ in range(3000)]}
    rows = [(i, n, role, f"{i}:{n};", 1) for i, roles in talks.items() for n, role in enumerate(roles)]
    table = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string, place int")
    got = defaultdict(list)
    for r in sorted(chat.format_chats(table).collect(), key=lambda r: (r.conv_id, r.place)):
        got[r.conv_id].append(r)
    for i, roles in talks.items():
        cost = sum((r.repair == "merge") * chat.MERGE + len(r.inserted) * chat.INSERT + (r.role != role) * chat.RELABEL
                   for r, role in zip(got[i], roles, strict=True)) + chat.end_cost(got[i][-1].role)
        assert cost == cheapest(roles)
        text = "".join(r.rendered for r in got[i])
        order = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert re.fullmatch("s?(ua)*u?", "".join(o[0] for o in order)) and text.count("<|im_end|>") == len(order)
        assert re.findall(r"\d+:\d+;", text) == [f"{i}:{n};" for n in range(len(roles))]


@pytest.mark.parametrize("run, label", [(toxicity.run_toxicity_scores, "toxic"), (resampling.run_quality_sample, "quality")])
def test_learnt_verdicts(spark, data_dir, run, label):
    folder = os.path.join(data_dir, "sf0.1")
    verdict = "predicted" if label == "toxic" else "cast(kept as int)"
    found = run(spark, folder).selectExpr("doc_id", f"{verdict} as verdict", "crc32(cast(doc_id as string)) % 5 = 0 as held_out")
    rows = found.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").selectExpr("verdict", f"{label} as label").collect()
    hit = {k: np.mean([r.verdict == k for r in rows if r.label == k]) for k in (0, 1)}
    assert hit[0] > 0.97 if label == "toxic" else hit[1] > 0.98
    assert hit[1] > 0.75 if label == "toxic" else hit[0] > 0.9


def test_toxicity_compares_whole_texts(spark):
    """Scores equal brute force over all words, and a copy of an example of rare words has its label."""
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=4)) for _ in range(300)]
    known = [i for i in range(700) if zlib.crc32(str(i).encode()) % 5]
    table = {i: " ".join(rng.choices(words[:250], k=rng.randrange(5, 40))) for i in known}
    rare = "these made up words stand nowhere else"
    table |= {known[0]: rare, 1000: rare, 1001: " ".join(words[200:]), 1002: "unheard of", 1003: None, 1004: rare + " but here"}
    labels = {i: int(i == known[0]) for i in known}
    got = {r.doc_id: r for r in toxicity.score_by_examples(
        spark.createDataFrame(list(table.items()), "doc_id long, text string"), spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")).collect()}
    assert got[1000].predicted == 1 and got[1000].evidence == [known[0]]
    counts = {i: Counter((t or "").split()) for i, t in table.items()}
    held = Counter(w for c in counts.values() for w in c)
    vectors = {i: {w: (1 + np.log(n)) * (np.log((len(table) + 1) / (held[w] + 1)) + 1e-3) for w, n in c.items()} for i, c in counts.items()}
    length = {i: np.sqrt(sum(x * x for x in v.values())) for i, v in vectors.items()}
    rate = 1.5 / (len(known) + 1)
    for i in [*known[:50], 1000, 1001, 1002, 1004]:
        near = sorted(((sum(x * vectors[e].get(w, 0) for w, x in vectors[i].items()) / length[i] / length[e], labels[e]) for e in known), reverse=True)[:toxicity.NEIGHBOURS]
        votes = [(min(1, c * c) / (1.05 - min(1, c * c)), y) for c, y in near]
        assert got[i].score == pytest.approx((sum(v * y for v, y in votes) + 0.5 * rate) / (sum(v for v, _ in votes) + 0.5), rel=1e-3)


def test_empty_tables(docs, tokens):
    none = docs.limit(0)
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int, quality int")
    for result in (bpe.token_digests(none, tokens), packing.pack_tokens(none, tokens), lines.keep_bitmaps(none),
                   near_duplicates.near_duplicates(none), mixing.mix(none), mixing.mixed_documents(none),
                   quality_rules.judge(none.withColumnRenamed("source", "host")), toxicity.score_by_examples(none, labels),
                   resampling.keep_quality_sample(none, labels)):
        assert result.count() == 0
    assert toxicity.score_by_examples(docs, labels).where("score = 0").count() == docs.count()
