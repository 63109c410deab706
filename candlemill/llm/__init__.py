"""Operators that prepare text corpora for training language models.

Unless noted otherwise, operators take a DataFrame with ``doc_id`` and ``text``, process texts of
any length in full, treat null text as empty, and return an empty result for empty input. Other
columns pass through unless overwritten by an output column of the same name. ``jobs`` applies
each operator to a directory of tables. Nothing else in the library imports this package.
"""

from candlemill.execution import register_module_by_value

register_module_by_value(__name__)
