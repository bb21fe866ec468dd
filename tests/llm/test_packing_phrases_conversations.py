"""Bin packing, phrase mining and conversation repair against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from openorders.llm import bin_packing, conversation_repair, phrase_mining

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


# -- packing ------------------------------------------------------------------------------

def test_documents_fill_few_sequences(spark, scratch_dir):
    texts = [None, "", "one", "one", "<|endoftext|> naïve  日本\n\n x ", "word " * 40, "a" * 3000,
             *[f"text {k} " * (k % 13) for k in range(200)]]
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, offset int").repartition(3)
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    got = bin_packing.fewest_sequences(docs, ranks, scratch_dir, capacity=32).toPandas()

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    expected = []
    for k, text in enumerate(texts):
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for piece, stop in enumerate(range(len(ids) % 32 or 32, len(ids) + 1, 32)):
            part = ids[start:stop]
            expected.append((k // 2, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
            start = stop
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(got[columns].itertuples(index=False, name=None)) == sorted(expected)

    by_place = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert (by_place.cumsum() - got.length == got.offset).all()
    assert by_place.sum().max() <= 32
    assert by_place.ngroups <= -(-got.length.sum() // 32) + 1
    assert bin_packing.fewest_sequences(docs.limit(0), ranks, f"{scratch_dir}/none").count() == 0


def test_fullest_combination_matches_all_choices():
    dice = random.Random(5)
    for _ in range(200):
        left = {dice.randint(1, 12): dice.randint(1, 3) for _ in range(4)}
        room = dice.randint(0, 25)
        chosen = bin_packing.fullest_combination(left, room)
        sums = {sum(n * k for n, k in zip(left, uses))
                for uses in itertools.product(*[range(c + 1) for c in left.values()])}
        assert all(uses <= left[n] for n, uses in chosen.items())
        assert sum(n * uses for n, uses in chosen.items()) == max(s for s in sums if s <= room)


# -- phrases ------------------------------------------------------------------------------

def brute_force_phrases(rows, least, best):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    for lang, f in counts.items():
        listed = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in listed.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * f[p[i:i + k]]}
        ranked = []
        for phrase in listed.keys() - inner:
            score, cut = min((2_000_000 * f[phrase] // (f[phrase[:k]] + f[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            ranked.append((-score, -f[phrase], " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("tries", [1, 5])
def test_phrases_match_brute_force(spark, scratch_dir, monkeypatch, tries):
    dice = random.Random(3)
    vocabulary = ["The", "the", "of", "New", "york", "Ça", "日本", "x y", "<b>", *[f"w{k}" for k in range(300)]]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]

    def text():
        return "".join(w + dice.choice([" ", " ", " ", "\t ", ", ", ".\n"])
                       for w in dice.choices(vocabulary, weights, k=dice.randint(0, 60)))

    rows = [(None, "en"), ("", None), (" , .", "de"), ("the of " * 3000, "en"),
            *[(text(), dice.choice(["en", "en", "de", None])) for _ in range(400)]]
    rows += rows[:50]
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in rows], "text string, lang string, score int")
    if tries > 1:
        monkeypatch.setattr(phrase_mining, "TRIE_PHRASES", 40)
    got = phrase_mining.collocations(docs, scratch_dir, least=4, best=150).collect()
    expected = sorted(brute_force_phrases(rows, 4, 150))
    assert len(expected) > 250
    assert sorted(map(tuple, got)) == expected


def test_no_documents_have_no_phrases(spark, scratch_dir):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrase_mining.collocations(docs, scratch_dir).collect() == []


# -- conversations ------------------------------------------------------------------------

def every_repair(turns, most):
    """Cost and letters of all edits up to a cost, written out without any shortcut."""
    def go(at, roles, cost, letters):
        if cost > most:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, letters
        for role in "ua":
            yield from go(at, roles + role, cost + 3, letters + "I")
        if at < len(turns):
            yield from go(at + 1, roles, cost + 4, letters + "D")
            if turns[at] != "-":
                extra = 3 * turns[at].isupper()
                yield from go(at + 1, roles + turns[at].lower(), cost + extra, letters + "K")
                for role in "ua":
                    yield from go(at + 1, roles + role, cost + extra + 3, letters + "R")
    return go(0, "", 0, "")


def test_cheapest_edits_match_all_edits():
    dice = random.Random(1)
    some = ["".join(dice.choices("suaxSUA-", k=4)) for _ in range(60)]
    for turns in ["".join(t) for n in range(4) for t in itertools.product("suaxSUA-", repeat=n)] + some:
        found = conversation_repair.cheapest_edits(turns)
        assert found == min(every_repair(turns, found[0])), turns


def test_conversations_are_repaired(spark):
    """The chat turns are made up for the test."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, None, "user", "First?"), (2, 3, "user", "Cut off"), (2, 5, None, None), (2, 5, "assistant", "Yes."),
        (3, 1, "user", "Twice."), (3, 1, "user", "Twice."), (3, 2, "assistant", "Once."),
        (4, 0, "assistant", ""), (None, 7, "user", "Whose?"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.conversation_repairs(turns.repartition(4)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi.\nassistant:Hello!")),
        2: (1, 1, 0, 1, 3, 8, "KDDK", digest("user:First?\nassistant:Yes.")),
        3: (0, 0, 1, 0, 1, 4, "KDK", digest("user:Twice.\nassistant:Once.")),
        4: (0, 1, 0, 0, 0, 4, "D", digest("")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Whose?\nassistant:")),
    }
    kept = conversation_repair.repaired_turns(turns).where("conv_id = 2").orderBy("turn").collect()
    assert [tuple(r) for r in kept] == [(2, 0, "user", "First?"), (2, 1, "assistant", "Yes.")]
    assert conversation_repair.conversation_repairs(turns.limit(0)).collect() == []


def test_a_conversation_longer_than_its_memory(spark):
    turns = spark.range(60_000).selectExpr("0L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat(repeat('Turn ', 100), id, '.') AS text")
    row = conversation_repair.conversation_repairs(turns).first()
    assert (row["cost"], len(row["audit"]), row["gaps"]) == (0, 60_000, 0)


def test_no_conversation_is_lost_among_many(spark):
    turns = spark.range(2500).selectExpr("id AS conv_id", "explode(array(0, 1)) AS turn").selectExpr(
        "conv_id", "turn", "if(turn = 0, 'user', 'assistant') AS role", "'Fine.' AS text").coalesce(1)
    repairs = conversation_repair.conversation_repairs(turns)
    assert (repairs.count(), repairs.where("audit = 'KK'").count()) == (2500, 2500)
    assert conversation_repair.repaired_turns(turns).count() == 5000
