"""Which documents the toxicity stage keeps when labels are plenty, few or missing. All texts are made up."""

import random

from pharmaflow.llm.toxicity import drop_toxic

DRAW = random.Random(6)
WORDS = "garden river music lesson weather report train station letter kitchen window table".split()
CLEAN = [" ".join(DRAW.choices(WORDS, k=30)) for _ in range(60)]
TOXIC = [text + " you are worthless trash and everyone hates you" for text in CLEAN[:30]]


def kept(spark, documents, texts, labels):
    marks = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    return {r.doc_id for r in drop_toxic(documents(texts), marks).collect()}


def test_toxic_documents_go_and_clean_ones_stay(spark, documents):
    labels = [(k, int(k >= 60), 1) for k in range(90) if k % 3]
    assert kept(spark, documents, CLEAN + TOXIC, labels) == set(range(60))


def test_few_labels_reject_no_clean_document(spark, documents):
    labels = [(0, 0, 1), (1, 0, 1), (2, 0, 1), (60, 1, 1), (61, 1, 1)]
    assert kept(spark, documents, CLEAN + TOXIC + [None, ""], labels) >= {*range(60), 90, 91}


def test_without_labels_everything_stays(spark, documents):
    assert len(kept(spark, documents, CLEAN + TOXIC, [])) == 90
    assert len(kept(spark, documents, CLEAN, [(0, 1, 1)])) == 60
