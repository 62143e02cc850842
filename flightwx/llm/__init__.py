"""Preparing text corpora for language-model training: filtering, deduplication, scanning,
mixing, packing, archiving and vector search, each as a Spark job over whole tables."""
