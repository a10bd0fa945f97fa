"""Turn web-crawl archives into analysis-ready tables of HTML pages.

Batch and Structured Streaming jobs share one set of DataFrame operators:
scan archives, split HTTP messages, keep HTML records, decode each with its
declared charset, flatten it to one line and key it by URL and fetch time.

Main entry points:

- :func:`crawlframe.session.build_session` / :func:`crawlframe.session.configure`
- :func:`crawlframe.sources.warc.warc_scan`
- :func:`crawlframe.operators.extract.extract_html` and ``kept_pages``
- :func:`crawlframe.plans.jobs.batch_extract_job`
- :func:`crawlframe.streaming.jobs.stream_extract_job`
"""
