"""The flight feed's reports and jobs, each a function of a session and a tables folder."""
