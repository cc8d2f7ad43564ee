"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Operators that score or classify documents
return one narrow row per document; those that transform documents pass the other columns through.

Each operator's module ends with a job that takes ``(spark, sf_dir)`` and runs the operator on a
directory of Parquet tables. The job writes its result to ``output``, which must not exist yet, or
to scratch space by default, and returns the saved table.
"""

from vicinal.llm.bpe import Lexicon, compile_lexicon, decode_ids, encode_texts
from vicinal.llm.chat import PartVisitor, format_chats, read_turns, text_under_loss
from vicinal.llm.clustering import ClusterSettings, cluster_embeddings
from vicinal.llm.embedding_duplicates import (
    CodeSettings,
    audit_recall,
    link_embeddings,
    link_with_audit,
)
from vicinal.llm.infill import InfillSettings, fill_in_middle, restore_texts
from vicinal.llm.language import (
    LanguageModel,
    drop_rejected_languages,
    identify_languages,
)
from vicinal.llm.mixing import Level, Recipe, mix_sources
from vicinal.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from vicinal.llm.personal_data import (
    DisclosurePolicy,
    find_personal_data,
    sanitise_texts,
)
from vicinal.llm.quality import Rule, default_rules, judge_by_host
from vicinal.llm.toxicity import (
    Network,
    NetworkSettings,
    fit_toxicity,
    flag_toxicity,
    score_toxicity,
)
from vicinal.llm.url_filter import UrlRule, filter_urls

__all__ = [
    "ClusterSettings",
    "CodeSettings",
    "DisclosurePolicy",
    "InfillSettings",
    "LanguageModel",
    "Level",
    "Lexicon",
    "MinHashSettings",
    "Network",
    "NetworkSettings",
    "PartVisitor",
    "Recipe",
    "Rule",
    "UrlRule",
    "audit_recall",
    "cluster_embeddings",
    "compile_lexicon",
    "decode_ids",
    "default_rules",
    "drop_near_duplicates",
    "drop_rejected_languages",
    "encode_texts",
    "fill_in_middle",
    "filter_urls",
    "find_personal_data",
    "fit_toxicity",
    "flag_toxicity",
    "format_chats",
    "identify_languages",
    "judge_by_host",
    "link_embeddings",
    "link_with_audit",
    "mix_sources",
    "near_duplicate_classes",
    "read_turns",
    "restore_texts",
    "sanitise_texts",
    "score_toxicity",
    "text_under_loss",
]
