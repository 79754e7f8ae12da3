"""Preparing text corpora for language-model training.

Each module holds one operator on Spark DataFrames of documents or pages:

* :mod:`repeats` -- remove token windows that occur more than once
* :mod:`pieces` -- encode texts into subword pieces and decode them
* :mod:`fluency` -- counting rules and n-gram perplexity
* :mod:`urlrules` -- allow and block lists of hosts and paths
* :mod:`quality` -- linear quality classifier on n-gram indicators
* :mod:`neardup` -- groups of near-duplicate documents
* :mod:`fingerprints` -- groups of documents whose similarity fingerprints differ in few bits
* :mod:`alignment` -- how the tokens of two tokenizers line up
* :mod:`negatives` -- hard negatives for training embeddings
* :mod:`licenses` -- licence notices inside texts
* :mod:`toxicity` -- toxic spans and document scores
* :mod:`leakage` -- benchmark passages inside training documents
* :mod:`maintext` -- main text of web pages

:mod:`words`, :mod:`frames` and :mod:`graphs` are their shared helpers, and
:mod:`queries` applies every operator to the tables of a folder.

Operators read only the columns they name, so further columns of any name may
be present. A null text has no words. They return one row per input row,
keyed by its id, unless they say otherwise.
"""
