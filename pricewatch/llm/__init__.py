"""Preparing text corpora for language-model training: mixing, quality,
near-duplicates, repeated passages, leaks of benchmarks, language, toxicity,
URL filtering, web archives and mail threads."""
