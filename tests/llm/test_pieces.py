import hashlib
import random
import time

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from tidemark.llm.pieces import Pieces, encode, load, read_model

MODEL = read_model()
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def with_rules(**rules):
    """The same vocabulary behind another normaliser."""
    spec = proto.ModelProto.FromString(MODEL)
    for name, value in rules.items():
        setattr(spec.normalizer_spec, name, value)
    return spec.SerializeToString()


def check(model, texts):
    own, library = load(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, (ids, ends) in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == library.decode(ids.tolist()), text
        assert ends.tolist() == [p.end for p in library.encode(text, return_type="proto").pieces], text


alphabet = st.sampled_from(list("abcdethnoirs  \n\t.,ABéß▁x01") + ["é", "ﬁ", "①", "한", "😀", "　", "́", "\x00", "１", "<s>", "the", "   "])
texts = st.lists(alphabet, max_size=40).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(texts, min_size=1, max_size=5))
def test_encodes_and_decodes_as_the_library(some):
    check(MODEL, some)


def test_long_runs_without_blanks():
    rng = random.Random(3)
    check(MODEL, ["".join(rng.choices("thenaosr", k=5000)), "a" * 3000, " " * 500, "=" * 999 + "\n" * 40])


def test_very_long_words_take_seconds():
    text = "".join(random.Random(8).choices("thenaosr한x", k=300_000))
    start = time.monotonic()
    check(MODEL, [text])
    assert time.monotonic() - start < 30


@settings(deadline=None, max_examples=200)
@given(texts)
def test_compiled_character_map(text):
    try:
        rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    except (AttributeError, RuntimeError, TypeError):
        pytest.skip("this version of the library gives no compiled map")
    compiled = proto.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    assert compiled
    check(with_rules(precompiled_charsmap=compiled), [text])
    check(with_rules(precompiled_charsmap=compiled, remove_extra_whitespaces=True), [text])


def test_unsupported_models_are_refused():
    spec = proto.ModelProto.FromString(MODEL)
    spec.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    with pytest.raises(ValueError):
        Pieces(spec.SerializeToString())


def test_rows(spark):
    rows = [(1, "Of the."), (1, "Of the."), (2, None), (None, "")]
    df = spark.createDataFrame(rows, "id int, t string").withColumn("p", encode(F.col("t"), MODEL))
    out = df.select("id", "p.ids", "p.ends", "p.decoded", F.sha2("p.decoded", 256).alias("sha")).collect()
    ids = LIBRARY.encode("Of the.")
    assert [r["ids"] for r in out] == [ids, ids, [], []] and [r["decoded"] for r in out] == ["Of the."] * 2 + [""] * 2
    assert out[0]["ends"][-1] == 7 and out[2]["sha"] == hashlib.sha256(b"").hexdigest()
    assert df.limit(0).count() == 0
