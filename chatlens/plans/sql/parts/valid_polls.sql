SELECT poll_id, poll_ts, poll_no, epoch, sweep FROM ({{polls}}) WHERE valid
