"""wryspark: a PySpark engine for labelling comments as ironic or sincere.

The package turns the whole text-classification workflow into DataFrame
jobs: reading and validating comment tables, reproducible splits,
tokenizers, vocabularies, feature counts, naive Bayes, fixed-weight CNN and
LSTM scoring, batching, sketches and streaming scoring.

Layout:
    functions/  column expressions (tokenizers, hashing, math)
    sources/    readers and writers (comments, reviews, vectors, models)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read tables from a folder
    streaming/  Structured Streaming scoring jobs
"""

__version__ = "0.1.0"
