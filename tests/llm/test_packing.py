import itertools

import numpy as np
import pytest

from aqframe.llm.best_fit import best_fit_decreasing, packed_matrix
from aqframe.llm.bin_completion import complete_bins, packed_pieces
from aqframe.llm.tokens import TextTokenizer, tokenizer_path

TEXTS = ["", None, "One two three.", "word " * 700, "don't  stop\tÀ é́ x <|endoftext|>", "One two three."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pack int")


def fewest_bins(sizes, capacity):
    for count in range(1, len(sizes) + 1):
        for bins in itertools.product(range(count), repeat=len(sizes)):
            if np.bincount(bins, weights=sizes).max() <= capacity:
                return count
    return 0


def test_bins_are_as_few_as_possible():
    random = np.random.default_rng(4)
    for _ in range(40):
        sizes = random.integers(1, 41, size=random.integers(1, 7))
        bins = complete_bins(sizes, 40)
        assert np.bincount(bins, weights=sizes).max() <= 40
        assert bins.max() + 1 == fewest_bins(sizes.tolist(), 40)


def test_search_improves_on_best_fit():
    sizes = np.array([6, 5, 5, 4, 4, 3, 3] * 3)
    assert complete_bins(sizes, 10).max() + 1 <= best_fit_decreasing(sizes, 10).max() + 1
    assert complete_bins(sizes, 10).max() + 1 == 9


def test_long_pieces_meet_two_shorter_ones():
    sizes = np.random.default_rng(1).integers(400, 901, size=4000)
    bins = complete_bins(sizes, 2048)
    assert np.bincount(bins, weights=sizes).max() <= 2048
    assert bins.max() + 1 <= 0.97 * (best_fit_decreasing(sizes, 2048).max() + 1)


def test_word_lookup_gives_the_tokenizers_ids():
    encoder = TextTokenizer(tokenizer_path("word_bpe_49k.json"))
    texts = [t or "" for t in TEXTS] + ["a\xa0b c\x1fd İSTANBUL ΣΑΣ ½ I'LL .'s x.'s", "z" * 3000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_fill_sequences_without_gaps_and_keep_all_ids(docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packed_pieces(docs, path, max_tokens=64).toPandas()
    encoder = TextTokenizer(path)
    for doc_id, ids in enumerate(encoder.encode(TEXTS)):
        own = rows[rows.id == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids.tolist(), 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert (own.length.iloc[:-1] == 64).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= 64


def test_matrix_rows_hold_all_segments(docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packed_matrix(docs, path, row_tokens=64, pad_id=7).collect()
    parts = {}
    for row in rows:
        ids, positions = (np.frombuffer(row[c], f"<u{row.id_bytes}") for c in ("ids", "positions"))
        assert len(ids) == len(positions) == 64 and (ids[row.segment_ends[-1] :] == 7).all()
        ends = zip(row.segment_ends, row.segment_ends[1:], row.doc_ids, row.starts, strict=False)
        for begin, end, doc, start in ends:
            parts[doc, start] = ids[begin:end].tolist()
            assert positions[begin:end].tolist() == list(range(end - begin))
    for doc_id, ids in enumerate(TextTokenizer(path).encode(TEXTS)):
        held = [part for (doc, _), part in sorted(parts.items()) if doc == doc_id]
        assert sum(held, []) == [*ids.tolist(), 0]


def test_empty_table_gives_no_rows(docs):
    path = tokenizer_path("word_bpe_49k.json")
    assert packed_pieces(docs.where("false"), path).count() == packed_matrix(docs.where("false"), path).count() == 0
