"""Reports and jobs for the gestational diabetes (GDM) study.

A participant may have multiple result rows. Reports count rows unless otherwise noted.
"""
