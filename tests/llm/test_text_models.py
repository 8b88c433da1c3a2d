"""Fill-in-the-middle examples, token alignment and the language model against plain versions, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carestar.llm import blocks, fill_in_middle, language_model, token_alignment
from carestar.llm.text import frees_memory
from carestar.llm.word_table_bpe import piece_bytes

random.seed(11)
WORDS = ["The", "the", "sea", "naïve", "hull,", "jib's", "日本", "x1y2", "😀", "under\nway", "<P", "re-rigged."]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, weights=range(len(WORDS), 0, -1), k=n))


TEXTS = [None, "", " ", "\n", "  a \n b\t\t c  ", "left ▁ right", "<|endoftext|> it's <s> \x00 \x1c ", "has <M> inside", *map(prose, [1, 2, 7, 40, 40, 40, 900, 20_000])]
TEXTS += TEXTS[-4:-2]


@pytest.fixture(scope="module")
def docs(spark):
    """An extra column whose name clashes with one that operators use inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, block string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


@pytest.fixture(scope="module")
def nameless(docs):
    """Repeated rows whose ids are null."""
    return docs.withColumn("doc_id", F.lit(None).cast("long")).where("text like '%sea%'").limit(2)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_examples_follow_the_draw_and_restore_their_texts(docs):
    unit = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    made = fill_in_middle.transform(docs, rate=90).withColumn("source", fill_in_middle.restored())
    forms = set()
    for r in made.collect():
        text = TEXTS[r.doc_id] or ""
        units = unit.findall(text)
        drawn = hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()
        h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        plain = not text or "<M>" in text or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.n, r.form, r.output, r.source.text) == (len(units), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        assert (r.output_sha256, r.source.sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (output, text))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_examples_of_empty_tables_and_null_ids(empty, nameless):
    assert fill_in_middle.transform(empty).count() == 0
    assert len({(r.form, r.prefix_chars is None) for r in fill_in_middle.transform(nameless).collect()}) == 1


def aligned_by_hand(texts: list[str | None]) -> list[tuple[int, int, int, int, int, int, str]]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    pieces = piece_bytes(tokenizer("byte_bpe_50k.json"))
    counts, found = Counter(), []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        read = [[pieces[i] for i in a],
                [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b), strict=True)]]
        if not text or {b"".join(r) for r in read} != {f" {text}".encode()}:
            found.append(([], "", 0, 0, 0))
            continue
        # The token of each that holds a byte.
        owners = [[i for i, p in enumerate(r) for _ in p] for r in read]
        links = list(dict.fromkeys(zip(*owners, strict=True)))
        groups, open_a, open_b = [], [], []
        for at, (i, j) in enumerate(zip(*owners, strict=True)):
            open_a += [i] * (i not in open_a[-1:])
            open_b += [j] * (j not in open_b[-1:])
            if at + 1 == len(owners[0]) or (owners[0][at + 1] != i and owners[1][at + 1] != j):
                groups.append(",".join(str(a[x]) for x in open_a) + "|" + ",".join(str(b[x]) for x in open_b))
                open_a, open_b = [], []
        ids = [(a[i], b[j]) for i, j in links]
        counts.update(set(ids))
        found.append((ids, ";".join(groups), len(a), len(b), len(groups)))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(n_a, n_b, n_groups, len(ids), sum(counts[x] == highest[x[0]] for x in ids), sum(counts[x] for x in ids),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for ids, groups, n_a, n_b, n_groups in found]


def test_alignment_matches_tokens_byte_by_byte(docs):
    got = token_alignment.align_tokens(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(aligned_by_hand(TEXTS)))


def test_alignment_holds_the_tokens_of_some_words_at_a_time(monkeypatch):
    aligner, sizes = token_alignment.load_aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")), []
    words = [f" word{i % 7}x{i}" for i in range(50)]
    at_once = aligner.align_all(words)
    align = aligner.align
    monkeypatch.setattr(aligner, "align", lambda part: sizes.append(len(part)) or align(part))
    monkeypatch.setattr(token_alignment, "ALIGNED_AT_ONCE", 8)
    in_parts = aligner.align_all(words)
    assert max(sizes) == 8 and sum(sizes) == 50
    assert in_parts[1] == at_once[1]
    assert all((x == y).all() for x, y in zip(in_parts[2], at_once[2], strict=True))
    assert all((in_parts[0][n] == c).all() for n, c in at_once[0].items())


def test_alignment_of_empty_tables_and_null_ids(empty, nameless):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    assert token_alignment.align_tokens(empty, *files).count() == 0
    assert all(r.doc_id is None and r.n_links for r in token_alignment.align_tokens(nameless, *files).collect())


def test_counts_are_the_same_for_any_number_of_ranges(docs):
    """The key ranges are only a way to spread the work."""
    rows = docs.select("doc_id", (F.col("doc_id") % 4 != 0).alias("learn"), "text")
    key_counts = []
    for parts in (1, 7):
        words = rows.mapInArrow(language_model._blocks, language_model.BLOCKS).mapInArrow(language_model._slices(parts, True), blocks.SLICES)
        summed = blocks.add_up(words, lambda keys, counts: {"totals": counts}, ["totals"], lambda keys, counts: [len(keys), int(counts.sum())])
        key_counts.append(tuple(summed.select(F.sum(F.col("summary")[0]), F.sum(F.col("summary")[1])).first()))
    assert key_counts[0] == key_counts[1]


def test_base_scores_match_counts_by_hand(docs):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    tokens = [[*(t or "").encode().translate(lower).split(), None] for t in TEXTS]
    counts = Counter(w for i, words in enumerate(tokens) if i % 4 for w in words)
    n, v = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert r.score < 0


def test_model_prefers_held_out_text_in_word_order(spark):
    """Texts that walk through words in one fixed order are likelier than the same words shuffled."""
    def walk() -> list[str]:
        start = random.randrange(50)
        return [f"w{(start + i) % 50}" for i in range(30)]

    held = walk()
    rows = [(i, " ".join(walk())) for i in range(40)] + [(100, " ".join(held)), (101, " ".join(random.sample(held, len(held))))]
    scores = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert scores[100].score > scores[101].score + 10
    assert scores[100].score > scores[100].base_score


def test_mixture_weights_reach_the_likeliest_shares():
    """One context, and words that the pair share predicts twice as well in three of four cases."""
    evidence = pd.DataFrame({"context": [3, 3], "pair": [8, language_model.ZERO], "word": [4, 4], "n": [300_000, 100_000]})
    weights = language_model.learn_mixture(evidence, rounds=2000)
    a = max((i / 1000 for i in range(1000)), key=lambda x: 3 * math.log(4 * x + 2 * (1 - x)) + math.log(2 * (1 - x) + 1e-12))
    assert weights[3][0] == pytest.approx(a, abs=0.01) and weights[0][0] == 0


def test_model_of_empty_tables_and_without_training_rows(empty, docs):
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert {r.n_known for r in language_model.score_texts(docs, F.lit(None).cast("boolean")).collect()} == {0}


def test_a_task_leaves_no_unused_memory_in_its_worker():
    """What stays of a task may lie above all that it freed, which the C library then keeps."""
    def resident() -> float:
        with open("/proc/self/smaps_rollup") as f:
            return int(re.search(r"Anonymous: +(\d+)", f.read())[1]) / 1024

    stays = []

    @frees_memory
    def task(batches):
        for batch in batches:
            held = [b"x" * (2000 + i % 100) for i in range(100_000)]
            stays.append(held[-1])
            yield len(held), resident()

    before = resident()
    [(_, most)] = task(iter([None]))
    assert most - before > 150
    assert resident() - before < 50
