"""The bit predictors' tables and probabilities, on a few texts made up for the test."""

import numpy as np

from starmine.llm import context_mixing as cm
from starmine.llm.language_model import count_corpus, fit_mixer, read_chunk

TEXTS = ["the old mill stands by the river", "the river runs past the old mill", "", "Ünïcode and\nbreaks", "the old mill"] * 3


def test_tables_hold_the_counts_and_chances_add_up_to_one(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS] + [(None,)], "text string")
    mixer = fit_mixer(count_corpus(docs).filter("NOT is_word").select("key", "n"))

    grams = read_chunk([t.encode() for t in TEXTS] + [b""]).grams
    _, bit, slots = cm.bit_steps(grams, mixer.bits)
    zeros, ones = (np.bincount(slots[:, bit == b].ravel(), minlength=len(mixer.counters)) for b in (0, 1))
    assert (mixer.counters == cm.pack_counts(zeros, ones)).all()

    for context in (grams[0], grams[40], 12345):  # the last one never came up
        every_byte = (np.arange(256) << cm.LAST) | (context & ((1 << cm.LAST) - 1))
        assert abs((10 ** mixer.log10(every_byte)).sum() - 1) < 1e-9


def test_tables_grow_with_the_strings_up_to_a_bound():
    sizes = [cm.offsets(cm.table_bits(n))[-1] for n in (0, 10**4, 10**5, 10**6, 10**12)]
    assert sizes == sorted(set(sizes)) and sizes[-1] <= len(cm.ORDERS) * 2**23


def test_small_counts_are_kept_exactly():
    n = np.arange(12)
    packed = cm.pack_counts(n, n[::-1])
    assert (np.rint(cm._COUNTS[packed >> 8]) == n).all() and (np.rint(cm._COUNTS[packed & 255]) == n[::-1]).all()
