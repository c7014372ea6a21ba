"""brevity: analytics for posts, snippets and other brief messages on Spark.

The package is organised by kind of work:

- ``sources``   reading tables, text files, LIBSVM points and the post feed;
- ``functions`` column expressions (hashtags, tokens, stemming, hashing);
- ``operators`` DataFrame-to-DataFrame building blocks (trends, filters,
  corpus parsing, log counts, sketches);
- ``plans``     whole jobs built from them (the topic classifier, the forest);
- ``streaming`` the same jobs run on Structured Streaming.

Every public operator takes and returns DataFrames, so the same code serves
batch tables and streams wherever the operator is stateless.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
