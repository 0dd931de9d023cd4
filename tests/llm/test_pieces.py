"""The piece transducer against the library, and decoding as an exact round trip."""

import os
import random

import pytest

from tierlake.llm.sentence_pieces import encode_documents, load

#: Odd texts, made up for the tests.
ODD = ["", " ", "   a", "a" + " " * 45 + "b  ", "\0 a\0b", "1234 56,7", "漢字 🙂🙂 ｱ \n\n\t", "ﬁ é é", "x" * 3000, "<s> </s> <0x0A> <unk>", "don't!!! ((((", "ЖжЖ жук", "aaaa bbbbbbbbb", " " * 70, "===== ----- ....", "ththth thinthin"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_match_the_library(spark, small_dir, path):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=path)
    pick = random.Random(3)
    letters = ["a", "b", "e", "n", "t", " ", " ", "th", "ing", "é", "\n", "1", "(", "ß", "the", "я", "語"]
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()] + ODD
    texts += ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(3000)]
    ids, limits = load(path).encode(texts)
    wrong = [(t, e) for t, e, a, b in zip(texts, library.encode(texts), limits, limits[1:]) if e != ids[a:b].tolist()]
    assert wrong == []


@pytest.mark.parametrize("part, setting, value", [
    ("trainer_spec", "model_type", 1), ("normalizer_spec", "remove_extra_whitespaces", True), ("normalizer_spec", "add_dummy_prefix", False)])
def test_models_of_another_kind_are_refused(path, tmp_path, part, setting, value):
    spec = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(path, "rb") as file:
        spec.ParseFromString(file.read())
    setattr(getattr(spec, part), setting, value)
    other = tmp_path / "other.model"
    other.write_bytes(spec.SerializeToString())
    with pytest.raises(ValueError, match="not"):
        load(str(other))


def test_documents_come_back_whole(spark, path):
    rows = [*enumerate(ODD), (None, None), (3, "again")]
    found = encode_documents(spark.createDataFrame(rows, "pieces long, text string"), path).collect()
    assert len(found) == len(rows) and all(r.decoded == (r.document.text or "") for r in found)
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
