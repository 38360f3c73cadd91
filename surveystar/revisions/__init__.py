"""Apply the panel's change data capture (CDC) feed of revisions and track its history.

A revision upserts or deletes one series, keyed by country and label. Revisions of a series are
ordered by ``revised_at``, then ``revision_id``, regardless of arrival order. Any revision may be
delivered more than once.
"""
