-- One row per commit of a finished day that names its author.
SELECT author_name, day FROM {{dated_activity}} WHERE kind = 'commit' AND author_name IS NOT NULL
