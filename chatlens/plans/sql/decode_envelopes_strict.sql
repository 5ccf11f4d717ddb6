SELECT seq, ts, channel, viewers, game, message FROM ({{decoded}}) WHERE decoded
