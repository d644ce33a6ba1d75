"""Topic analytics for Q&A forum posts on Spark.

Lands daily post deliveries and weekly dimension exports into a lake, keeps
the current version of every post, builds cleaned training examples from
questions and their tags, trains a TF-IDF + multinomial logistic regression
topic classifier with MLlib, scores posts in batch or as a stream, and
publishes a ranked report of the most frequent topics.
"""

__version__ = "0.1.0"
