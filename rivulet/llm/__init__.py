"""Operators for preparing training data: search and near copies among vectors
and texts, toxicity, language, packing, archives, URL rules, vocabulary pieces
and the main text of pages. The rest of the library does not depend on them."""
