"""Readers, parsers and writers.

Line tables have the shape ``(file_name string, line_no bigint, line string)``;
they come from Parquet tables or from raw text files through
:func:`read_text_lines`.  The parsers turn them into the corpus relations.
"""

from driftwood.sources.corpus_lines import (
    classify_stem_lines,
    classify_topic_lines,
    classify_vector_lines,
    parse_stem_dictionary,
    parse_term_vectors,
    parse_topic_assignments,
    read_category_assignments,
    read_stem_dictionary,
    read_term_vectors,
)
from driftwood.sources.files import (
    read_text_lines,
    write_csv_overwrite,
    write_text_report,
)
from driftwood.sources.position_log import POSITION_COLUMNS, read_position_csv
from driftwood.sources.tables import read_table

__all__ = [
    "POSITION_COLUMNS",
    "classify_stem_lines",
    "classify_topic_lines",
    "classify_vector_lines",
    "parse_stem_dictionary",
    "parse_term_vectors",
    "parse_topic_assignments",
    "read_category_assignments",
    "read_position_csv",
    "read_stem_dictionary",
    "read_table",
    "read_term_vectors",
    "read_text_lines",
    "write_csv_overwrite",
    "write_text_report",
]
