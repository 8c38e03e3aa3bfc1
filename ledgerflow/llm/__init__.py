"""Jobs that prepare text corpora for language-model training, each a Spark operator."""
