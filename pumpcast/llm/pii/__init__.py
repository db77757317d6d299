"""PII detection using regex patterns, plus a CRF tagger for the formats that they miss."""

from pumpcast.llm.pii.examples import labelled_examples
from pumpcast.llm.pii.patterns import KINDS
from pumpcast.llm.pii.tagger import find_personal_data, fit_tagger, redact

__all__ = ["KINDS", "find_personal_data", "fit_tagger", "labelled_examples", "redact"]
