"""DataFrame -> DataFrame building blocks and reports.

Each function takes typed input tables (see ``inboxlens.sources``) and returns a
lazy DataFrame.  Modules:

* ``quality``    -- duplicate reports and activity on unknown campaigns.
* ``cohorts``    -- the recently active cohort and its whole history.
* ``funnel``     -- distinct openers, clickers and hard bouncers per campaign or list.
* ``frequency``  -- person-months and clicks by campaigns acted on per month.
* ``engagement`` -- per-campaign engagement from each person's latest click month.
* ``lists``      -- member rates, monthly status counts and net list growth.
* ``features``   -- the per-campaign modelling table.
"""
