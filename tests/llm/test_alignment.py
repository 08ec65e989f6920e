"""Tokenizer alignment against all token pairs of small made-up texts."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.vocabulary import byte_letters, tokenizer_file
from tidemark.session import written
from pyspark.sql import functions as F

TEXTS = [None, "", "one", "Unbelievably long-winded sentences, tokenized twice.", " two  spaces ", "tab\tand\nline", "日本語 🎉 été",
         "odd ▁ mark", "<|endoftext|> <s> <unk> <0x41>", "a" * 500, "one", " ".join(f"word{i}" for i in range(300)), " x", " " * 3000]


def spans(tokens):
    out, at = [], 0
    for token_id, content in tokens:
        out.append((token_id, at, at + len(content)))
        at += len(content)
    return out


def expected():
    byte = Tokenizer.from_str(tokenizer_file(alignment.BYTE_TOKENIZER).decode())
    byte.encode_special_tokens = True
    piece = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(alignment.PIECE_TOKENIZER))
    of = {letter: b for b, letter in enumerate(byte_letters())}
    rows, links = [], []
    for text in TEXTS:
        a = [(i, bytes(of[c] for c in byte.id_to_token(i))) for i in byte.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i) else piece.id_to_piece(i).replace("▁", " ").encode())
             for i in piece.encode(text or "")]
        given = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != given or b"".join(x for _, x in b) != given:
            a = b = []
        a, b = spans(a), spans(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, s, e in a if low <= s and e <= high], [i for i, s, e in b if low <= s and e <= high])
                  for low, high in zip([0, *ends], ends)]
        links.append([(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)])
        rows.append((len(a), len(b), len(groups), len(links[-1]), sum(len(x) * len(y) for x, y in groups),
                     ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    count = Counter(pair for one in links for pair in one)
    top = {j: max(n for (_, k), n in count.items() if k == j) for _, j in count}
    return [(*row, sum(count[p] == top[p[1]] for p in one), sum(count[p] for p in one)) for row, one in zip(rows, links)]


@pytest.mark.parametrize("held", [0, 20, alignment.HELD_PAIRS])
def test_alignments_equal_all_token_pairs(spark, monkeypatch, held):
    monkeypatch.setattr(alignment, "HELD_PAIRS", held)
    monkeypatch.setattr(alignment, "BATCH_BYTES", 100)
    rows = [(i, t, 1, 2, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a long, row long, pairs string").repartition(3)
    files = [tokenizer_file(f) for f in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]
    stored = written(alignment.alignments(docs, *files).withColumn("row", F.monotonically_increasing_id()), "test")
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_group_links, r.groups, r.n_best, r.count_sum)
           for r in alignment.with_pair_counts(stored).collect()}
    assert got == dict(enumerate(expected()))


def test_group_links_are_all_pairs_of_a_group():
    side = lambda ends: alignment.Side(alignment.np.arange(len(ends)), alignment.np.array(ends), alignment.np.array([0, len(ends)]))
    x = alignment.align(side([2, 5, 6, 9]), side([3, 5, 8, 9]))
    row, column, value = x.group_links()
    assert set(zip(row.tolist(), column.tolist())) == {(0, 0), (0, 1), (1, 0), (1, 1), (2, 2), (2, 3), (3, 2), (3, 3)}
    assert set(zip(*(v.tolist() for v in x.links))) == {(0, 0, 2), (1, 0, 1), (1, 1, 2), (2, 2, 1), (3, 2, 2), (3, 3, 1)}


def test_empty_and_null_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    for name, rows in (("none", []), ("odd", [(None, None), (None, None), (1, "a b"), (1, "a b")])):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, name, "documents.parquet"))
        got = alignment.document_alignments(spark, os.path.join(tmp_path, name)).collect()
        assert len(got) == len(rows)
    assert sorted((r.n_a, r.n_links, r.groups_sha256 == "") for r in got) == [(0, 0, True)] * 2 + [(2, 2, False)] * 2
