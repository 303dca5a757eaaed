"""Jobs that prepare text corpora for training language models.

Each module holds one job: its operators take DataFrames and parameters, and its last
function takes ``(spark, folder)`` and runs the job over the tables of a folder.

* ``toxicity``         - a sparse linear toxicity classifier over hashed word features.
* ``near_duplicates``  - classes of near-identical documents by weighted MinHash.
* ``decontamination``  - benchmark passages in documents, by a positional inverted index.
* ``mixing``           - a training mix with target weights for its sources.
* ``token_records``    - token ids in checksummed binary records with an offset index.
* ``language_model``   - a hierarchical Pitman-Yor language model.
* ``trusted_quality``  - perplexity under a Kneser-Ney model of trusted text.
* ``secrets``          - credentials in texts, told apart by who else uses them.
* ``chat_format``      - conversations as training text with a loss mask.
* ``quality_rules``    - document statistics and a learned list of quality rules.
* ``conversation_trie`` - conversations that begin alike, from branches of stored turns.
* ``manifest``         - hash trees that prove single documents and find changed ones.
* ``personal_data``    - personal data in texts by form, checksum and nearby words.
* ``places``           - numbering the rows of large groups in order.
* ``words``            - splitting Arrow columns of text into words, for jobs in Python.
"""
