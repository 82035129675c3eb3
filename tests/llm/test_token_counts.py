"""Test the longest-match automaton against a brute-force greedy matcher that tries every piece length."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starloom.llm.queries import document_token_counts, read_table
from starloom.llm.token_counts import LongestMatchAutomaton, count_tokens
from starloom.llm.vocabularies import read_word_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def count_word_tokens_reference(word, pieces, max_piece_length=48):
    prefixed_word, start, count = b" " + word, 0, 0
    while start < len(prefixed_word):
        match_ends = (
            end
            for end in range(
                min(start + max_piece_length, len(prefixed_word)), start, -1
            )
            if prefixed_word[start:end] in pieces
        )
        start, count = next(match_ends, None), count + 1
        if start is None:
            return 0
    return count


def compute_expected_counts(text, pieces):
    counts = [
        count_word_tokens_reference(word, pieces)
        for word in (text or "").encode().split()
    ]
    return len(counts), sum(counts) + counts.count(0), counts.count(0)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(rb" ?[ab]{1,4}| ", fullmatch=True)),
    st.from_regex(rb"[ab]{1,12}", fullmatch=True),
)
def test_automaton_count_matches_greedy_reference(base_pieces, word):
    for pieces in (
        base_pieces,
        base_pieces | {b" a", b" b", b"a"},
        base_pieces | {b" ", b"a", b"b"},
    ):
        assert LongestMatchAutomaton(pieces).count(word) == count_word_tokens_reference(
            word, pieces
        )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocabulary = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), "utf-8")
    tokenizer = Tokenizer(models.WordPiece.from_file(str(tmp_path / "vocab.txt")))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["abcdz abcdx\tabcdy", "abcd b abcz", "ééb è"]
    expected_tokens = [tokenizer.encode(text).tokens for text in texts]
    counts_df = count_tokens(
        make_documents(spark, texts), read_word_pieces(str(tmp_path / "vocab.txt"))
    )
    assert collect_by_doc_id(counts_df, "n_tokens", "n_unknown") == [
        (len(tokens), tokens.count("[UNK]")) for tokens in expected_tokens
    ]


def test_edge_case_counts_match_greedy_reference(odd_docs, piece_model):
    pieces = set(read_word_pieces(piece_model))
    assert collect_by_doc_id(count_tokens(odd_docs, pieces), *COUNT_COLUMNS) == [
        compute_expected_counts(text, pieces) for text in EDGE_CASE_TEXTS
    ]


def test_query_matches_greedy_reference(spark, small_data, piece_model):
    pieces = set(read_word_pieces(piece_model))
    texts = collect_by_doc_id(read_table(spark, small_data, "documents"), "text")
    assert collect_by_doc_id(
        document_token_counts(spark, small_data), *COUNT_COLUMNS
    ) == [compute_expected_counts(text, pieces) for text in texts]
