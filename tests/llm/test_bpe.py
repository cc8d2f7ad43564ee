import hashlib
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from vicinal.llm.bpe import (
    Codec,
    Transducer,
    Vocabulary,
    compile_lexicon,
    decode_ids,
    encode_texts,
    lexicon_bpe_round_trip,
    tokenizer_path,
)
from vicinal.plans.sizing import create_small_df

TEXT_FRAGMENTS = [
    *" \n\t'stdm1!é²٣😀\u00a0\u3000\u0085\x1c\0",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "aa",
]
TEXT_FRAGMENTS += ["e\u0301", "<|endoftext|>", "<|endof", "text|>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def lexicon(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(5000, 1)), (2, "".join(TEXT_FRAGMENTS) * 2)]
    )
    return compile_lexicon(docs, tokenizer_path(), max_words=300)


@pytest.fixture(scope="module")
def codec(lexicon):
    return Codec(lexicon.tables())


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        codec.decode(ids.values.to_numpy(), ids.offsets.to_numpy()).to_pylist() == texts
    )


def test_very_long_words_match_reference_tokenizer(codec, library):
    texts = [
        "a" * 100_001,
        " " * 5000,
        "=" * 777,
        "".join(Random(0).choices("abcdeé", k=30_000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


WORDS = st.text("abc", max_size=5).map(str.encode)


@given(st.dictionaries(WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(WORDS))
@settings(deadline=None)
def test_transducer_is_correct_and_minimal(entries, extra_words):
    transducer = Transducer.compile(entries)
    words = [*entries, *extra_words]
    accepted, ids = transducer.translate(pa.array(words, pa.binary()))
    assert accepted.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]

    def compute_residual(prefix):
        ids_by_suffix = {
            w[len(prefix) :]: tuple(ids)
            for w, ids in entries.items()
            if w.startswith(prefix)
        }
        common_prefix_len = len(os.path.commonprefix(list(ids_by_suffix.values())))
        return frozenset(
            (suffix, ids[common_prefix_len:]) for suffix, ids in ids_by_suffix.items()
        )

    residuals = {
        compute_residual(word[:length])
        for word in entries
        for length in range(len(word) + 1)
    }
    assert transducer.n_states == len(residuals) + 1


def test_memory_mapped_lexicon_contains_only_frequent_words(lexicon):
    transducer = lexicon.tables().transducer
    assert not transducer.keys.flags.owndata and not transducer.keys.flags.writeable
    accepted, _ = transducer.translate(
        pa.array([b" ing", b" unheard", b"<|endoftext|>"])
    )
    assert accepted.tolist() == [True, False, True]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, library, packed):
    docs = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "ids", "n_tokens", "word"
    ).coalesce(1)
    lexicon = compile_lexicon(docs if packed else docs.limit(0), tokenizer_path())
    encoded = encode_texts(docs, lexicon, packed=packed)
    actual = decode_ids(encoded, lexicon).select("text", "n_tokens", "word").collect()
    texts = [row[1] or "" for row in EDGE_CASE_ROWS]
    assert actual == [(text, len(library.encode(text).ids), "mine") for text in texts]
    assert encode_texts(docs.limit(0), lexicon).collect() == []


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, lexicon, library):
    # Deliberately invalid: a truncated emoji token sequence and an out-of-vocabulary id.
    invalid_ids = [*library.encode("a😀").ids[:-1], 99_999, 50256]
    id_lists = [invalid_ids, None, [], [None, -1, 64]]
    df = create_small_df(spark, enumerate(id_lists), "i int, ids array<long>")
    actual = [row.text for row in decode_ids(df, lexicon).orderBy("i").collect()]
    assert actual == [
        library.decode(invalid_ids, skip_special_tokens=False),
        "",
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_job_matches_reference_tokenizer(spark, library, any_data_dir):
    actual = collect_by_id(lexicon_bpe_round_trip(spark, any_data_dir))
    for doc in spark.read.parquet(f"{any_data_dir}/documents.parquet").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4"), decoded)
        )
        assert actual[doc.doc_id] == (doc.doc_id, len(ids), *digests)
