"""Preparing text corpora for language-model training: filtering, de-duplication,
decontamination, extraction, archives and tokenization, each as a Spark job."""
