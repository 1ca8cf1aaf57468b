"""Operators that turn web pages and raw documents into training data for language models.

Document tables have an integer ``doc_id`` and a ``text``; page tables have ``page_id``, ``url`` and ``html``;
vector tables have ``vec_id`` and ``embedding``. Unless an operator documents otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- every input row produces its own result, including duplicate rows and rows with a null id;
- a null ``doc_id`` sorts last;
- extra columns are ignored regardless of name, and document filters pass them through unchanged;
- empty input produces an empty result.
"""
