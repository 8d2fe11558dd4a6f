"""Text corpus preprocessing for language model training.

========================  ===========================================================
``language``              language proportions from a mixture of n-gram models
``toxicity``              weakly supervised toxicity classifier
``near_duplicates``       near-duplicate clustering with MinHash LSH and odd sketches
``substrings``            duplicate substrings via relative Lempel-Ziv parsing
``decontamination``       benchmark leaks, even with changed names and numbers
``neighbours``            nearest-neighbour search with multiprobe p-stable LSH
``chat``                  one training example per assistant turn
``packing``               best-fit packing of documents into sequences
``sharding``              deterministic shuffling and sharding
``token_files``           random-access token ID files
``infilling``             fill-in-the-middle examples, split using a Fenwick tree
``hard_negatives``        contrastive triplets, filtered by segment summaries
``perplexity``            log-probabilities under a log-bilinear word model
``queries``               entry points that run these on a directory of tables
========================  ===========================================================

Nothing else in the library depends on this package.
"""
