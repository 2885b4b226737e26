"""Toxicity: windows against plain compression, telling words, odd rows."""

import numpy as np
import pyarrow as pa
import zstandard
from corpus import prose
from pyspark.sql import functions as F

from tradelens.llm.toxicity import FEATURES, SAVED, WINDOW_WORDS, ToxicityModel, _telling_words, with_toxicity


def test_features_equal_plain_compression_of_each_window():
    shared = (" " + prose(1, 400)).encode()
    telling = b" blockhead numbskull dunderpate "  # made-up insults
    model = ToxicityModel(shared[: len(telling)] + shared, telling + shared, np.zeros(1 + FEATURES))
    texts = [prose(2, 37), "You BLOCKHEAD\tand numbskull, " + prose(3, 25), "", None, "dunderpate"]
    found = model.features(pa.array(texts))
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=4, target_length=32,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)
    size = lambda words, window: len(zstandard.ZstdCompressor(
        compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    ).compress(window))
    for text, row in zip(texts, found):
        text, gains = (text or "").lower().replace("\t", " "), []
        words = text.split(" ") if text else []
        for k in range(0, len(words), WINDOW_WORDS):
            window = " ".join(words[k : k + WINDOW_WORDS]).encode()
            gains.append(size(model.ordinary, window) - size(model.toxic, window))
        for k, least in enumerate(SAVED):
            count = sum(g >= least for g in gains)
            assert np.allclose(row[3 * k : 3 * k + 3], [count > 0, np.log1p(count), count / max(len(gains), 1)])
        assert row[-1] == max([0, *gains])
    assert found[1, 0] == 1 and found[0, 0] == 0


def test_telling_words_of_a_small_language_and_of_copies(spark):
    # Made-up insults: "Dummkopf" stands in 12 of 900 toxic texts only; "zyx" words stand in copies of one toxic text.
    rows = [(f"{prose(k, 12)} blockhead {prose(5000 + k, 6)}", 1) for k in range(600)]
    rows += [(f"{prose(k, 4)} dummkopf {prose(7000 + k, 4)}", 1) for k in range(12)]
    rows += [("zyxa zyxb zyxc zyxd", 1)] * 288
    rows += [(prose(10_000 + k, 20), 0) for k in range(900)] + [(None, 1), ("", 0)]
    sample = spark.createDataFrame(rows, "text string, toxic int")
    assert sorted(_telling_words(sample, 901, 901)) == ["blockhead"]
    more = sample.unionByName(spark.createDataFrame([(f"{prose(k, 4)} dummkopf {prose(8000 + k, 4)}", 1) for k in range(20)], sample.schema))
    assert sorted(_telling_words(more, 921, 901)) == ["blockhead", "dummkopf"]


def test_odd_rows_score_alike(spark):
    labelled = spark.createDataFrame(
        [(f"{prose(k, 30)}{' blockhead ' + prose(900 + k, 5) if k % 2 else ''}", k % 2) for k in range(120)], "text string, toxic int")
    insult = f"{prose(7, 8)} blockhead {prose(8, 8)}"
    rows = [(1, None, 5), (2, "", 5), (3, " \n", None), (4, prose(1, 200_000), 5), (None, insult, 5), (None, insult, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    found = with_toxicity(docs, labelled).orderBy(F.col("doc_id").asc_nulls_last()).collect()
    assert len(found) == 6 and found[0].toxicity == found[1].toxicity == found[2].toxicity < 0.3
    assert found[4].toxicity == found[5].toxicity > 0.5 and 0 <= found[3].toxicity <= 1
    assert with_toxicity(docs.limit(0), labelled).count() == 0
