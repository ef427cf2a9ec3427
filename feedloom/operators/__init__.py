"""The jobs, each a function from DataFrames to a DataFrame.

* ``feed``: harvest orders, page plans, URLs, page health and restarts.
* ``papers``: the harvest itself (entries to a de-duplicated papers table) and the
  selections and reports over papers.
* ``chat``: threads, requests, token budgets and buffered replies.
* ``replies``: streamed reply bodies and the chunk log.
* ``links``: jobs that join the paper and inference halves.
* ``remote``: the two remote calls (feed fetch and chat completion).
* ``tokens``: token counts with a tokenizer file.
"""
