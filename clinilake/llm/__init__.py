"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` columns. The rest of the library does not
depend on this package. See this package's ``README.md`` for usage and scaling notes.
"""

from clinilake.llm.backoff_automaton import Smoothing
from clinilake.llm.bpe import decode_documents, encode_documents
from clinilake.llm.corpus import keep_rows
from clinilake.llm.decontamination import find_contamination
from clinilake.llm.exact_dedup import (
    exact_duplicates,
    index_snapshot,
    open_snapshot,
    unseen_documents,
)
from clinilake.llm.filter_audit import audit_filters, filter_evidence
from clinilake.llm.lm_scoring import score_language_model
from clinilake.llm.near_dedup import near_duplicates
from clinilake.llm.periodic_runs import collapse_periodic_runs
from clinilake.llm.quality import (
    RuleEnsemble,
    filter_quality,
    fit_quality_rules,
    score_quality,
)
from clinilake.llm.secret_candidates import find_candidates
from clinilake.llm.secret_examples import starter_findings
from clinilake.llm.secret_scan import SecretForest, fit_secret_forest, scan_secrets
from clinilake.llm.session import CORPUS_SETTINGS, build_session
from clinilake.llm.sharding import assign_shards, write_shards
from clinilake.llm.shingle_sets import Similarity
from clinilake.llm.substring_dedup import remove_repeated_passages
from clinilake.llm.token_counts import count_tokens
from clinilake.llm.toxicity import (
    PuTraining,
    ToxicityModel,
    filter_toxic,
    fit_toxicity,
    score_toxicity,
    toxic_share,
)

__all__ = [
    "CORPUS_SETTINGS",
    "PuTraining",
    "RuleEnsemble",
    "SecretForest",
    "Similarity",
    "Smoothing",
    "ToxicityModel",
    "assign_shards",
    "audit_filters",
    "build_session",
    "collapse_periodic_runs",
    "count_tokens",
    "decode_documents",
    "encode_documents",
    "exact_duplicates",
    "filter_evidence",
    "filter_quality",
    "filter_toxic",
    "find_candidates",
    "find_contamination",
    "fit_quality_rules",
    "fit_secret_forest",
    "fit_toxicity",
    "index_snapshot",
    "keep_rows",
    "near_duplicates",
    "open_snapshot",
    "remove_repeated_passages",
    "scan_secrets",
    "score_language_model",
    "score_quality",
    "score_toxicity",
    "starter_findings",
    "toxic_share",
    "unseen_documents",
    "write_shards",
]
