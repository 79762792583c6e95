"""Text corpus preparation for language model training.

Document operators read the ``doc_id`` and ``text`` columns. Annotating operators preserve all input
rows and columns, except that a result column replaces an input column of the same name.
Intermediate results are written under ``spark.checkpoint.dir``, so jobs tolerate executor loss.
"""

from bronzemill.llm.chat import format_conversations
from bronzemill.llm.decontamination import mark_contaminated
from bronzemill.llm.language_id import fit_language_classifier, identify_languages
from bronzemill.llm.language_model import fit_language_model, score_documents
from bronzemill.llm.mixing import mix_sources
from bronzemill.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from bronzemill.llm.quality import QualityRules, judge_quality
from bronzemill.llm.repeated_spans import remove_repeated_spans
from bronzemill.llm.role_repair import RepairCosts
from bronzemill.llm.token_files import read_token_files, write_token_files
from bronzemill.llm.url_filter import judge_urls, rule_table

__all__ = [
    "QualityRules",
    "RepairCosts",
    "drop_near_duplicates",
    "fit_language_classifier",
    "fit_language_model",
    "format_conversations",
    "identify_languages",
    "judge_quality",
    "judge_urls",
    "mark_contaminated",
    "mark_near_duplicates",
    "mix_sources",
    "read_token_files",
    "remove_repeated_spans",
    "rule_table",
    "score_documents",
    "write_token_files",
]
