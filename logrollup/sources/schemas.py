"""Declared schemas of the raw log families, as Spark DDL.

Readers always apply one of these; a schema is never inferred, because a
declared schema that disagrees with the data must show up as NULL columns
(see the profile jobs) rather than silently change the table.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Flow log records: 14 space-separated fields, epoch-second start and end.
VPC = (
    "version INT, accountId STRING, interfaceId STRING, srcAddr STRING, dstAddr STRING, "
    "srcPort INT, dstPort INT, protocol BIGINT, packets BIGINT, bytes BIGINT, "
    "start BIGINT, `end` BIGINT, action STRING, logStatus STRING"
)

# Extended flow records in snake_case, with placement and routing fields.
VPC_EXTENDED = (
    "version INT, account_id STRING, interface_id STRING, srcaddr STRING, dstaddr STRING, "
    "srcport INT, dstport INT, protocol BIGINT, packets BIGINT, bytes BIGINT, "
    "start BIGINT, `end` BIGINT, action STRING, log_status STRING, "
    "vpc_id STRING, subnet_id STRING, instance_id STRING, tcp_flags INT, type STRING, "
    "pkt_srcaddr STRING, pkt_dstaddr STRING, region STRING, az_id STRING, "
    "sublocation_type STRING, sublocation_id STRING, pkt_src_aws_service STRING, "
    "pkt_dst_aws_service STRING, flow_direction STRING, traffic_path INT"
)

# Web firewall requests, one nested JSON object per line; timestamp is epoch ms as text.
WAF = (
    "timestamp STRING, webaclId STRING, action STRING, formatVersion INT, "
    "httpRequest STRUCT<clientIp: STRING, country: STRING, "
    "headers: ARRAY<STRUCT<name: STRING, value: STRING>>, "
    "uri: STRING, args: STRING, httpVersion: STRING, httpMethod: STRING, requestId: STRING>, "
    "httpSourceId STRING, httpSourceName STRING, "
    "requestBodySize INT, requestBodySizeInspectedByWAF INT, "
    "terminatingRuleId STRING, terminatingRuleType STRING, "
    "ruleGroupList ARRAY<STRUCT<ruleId: STRING, ruleAction: STRING>>, "
    "rateBasedRuleList ARRAY<STRUCT<ruleId: STRING>>, "
    "nonTerminatingMatchingRules ARRAY<STRUCT<ruleId: STRING>>, "
    "requestHeadersInserted STRING, responseCodeSent INT, labels ARRAY<STRUCT<name: STRING>>, "
    "captchaResponse STRING, challengeResponse STRING, ja3Fingerprint STRING"
)

# The request fields an export report keeps, all as text, so that an
# unexpected type in any other field cannot void a message.
WAF_EXPORT_FIELDS = (
    "timestamp STRING, webaclId STRING, action STRING, terminatingRuleId STRING, httpSourceId STRING, "
    "httpRequest STRUCT<clientIp: STRING, country: STRING, uri: STRING, httpMethod: STRING, requestId: STRING>"
)

# Log-export envelope around one web firewall request held as JSON text.
WAF_ENVELOPE = "ingestionTime STRING, log STRING, logStream STRING, message STRING"

# API audit events with the full identity tree; payloads stay raw JSON text.
CLOUDTRAIL = (
    "eventVersion STRING, "
    "userIdentity STRUCT<type: STRING, principalId: STRING, arn: STRING, accountId: STRING, "
    "invokedBy: STRING, accessKeyId: STRING, userName: STRING, "
    "sessionContext: STRUCT<"
    "attributes: STRUCT<mfaAuthenticated: STRING, creationDate: STRING>, "
    "sessionIssuer: STRUCT<type: STRING, principalId: STRING, arn: STRING, "
    "accountId: STRING, userName: STRING>, "
    "ec2RoleDelivery: STRING, webIdFederationData: MAP<STRING, STRING>>>, "
    "eventTime STRING, eventSource STRING, eventName STRING, awsRegion STRING, "
    "sourceIPAddress STRING, userAgent STRING, errorCode STRING, errorMessage STRING, "
    "requestParameters STRING, responseElements STRING, additionalEventData STRING, "
    "requestID STRING, eventID STRING, "
    "resources ARRAY<STRUCT<ARN: STRING, accountId: STRING, type: STRING>>, "
    "eventType STRING, apiVersion STRING, readOnly STRING, recipientAccountId STRING, "
    "serviceEventDetails STRING, sharedEventID STRING, vpcEndpointId STRING, eventCategory STRING, "
    "tlsDetails STRUCT<tlsVersion: STRING, cipherSuite: STRING, clientProvidedHostHeader: STRING>"
)

# Storage API audit events: short identity, typed parameters, sizes and booleans.
CLOUDTRAIL_COMPACT = (
    "eventVersion STRING, userIdentity STRUCT<type: STRING, invokedBy: STRING>, "
    "eventTime STRING, eventSource STRING, eventName STRING, awsRegion STRING, "
    "sourceIPAddress STRING, userAgent STRING, "
    "requestParameters STRUCT<bucketName: STRING, Host: STRING, acl: STRING>, "
    "responseElements STRING, "
    "additionalEventData STRUCT<AuthenticationMethod: STRING, bytesTransferredIn: INT, "
    "bytesTransferredOut: INT, CipherSuite: STRING, SignatureVersion: STRING, x_amz_id_2: STRING>, "
    "requestID STRING, eventID STRING, readOnly BOOLEAN, "
    "resources ARRAY<STRUCT<accountId: STRING, ARN: STRING, type: STRING>>, "
    "eventType STRING, managementEvent BOOLEAN, recipientAccountId STRING, "
    "sharedEventID STRING, eventCategory STRING, "
    "tlsDetails STRUCT<tlsVersion: STRING, cipherSuite: STRING, clientProvidedHostHeader: STRING>"
)

# Network firewall events; sub-structs exist only for their event type.
FIREWALL = (
    "firewall_name STRING, availability_zone STRING, event_timestamp STRING, "
    "event STRUCT<timestamp: STRING, event_type: STRING, flow_id: BIGINT, "
    "src_ip: STRING, src_port: INT, dest_ip: STRING, dest_port: INT, proto: STRING, "
    "app_proto: STRING, tcp: STRUCT<tcp_flags: STRING, syn: BOOLEAN, ack: BOOLEAN>, "
    "netflow: STRUCT<pkts: BIGINT, bytes: BIGINT, start: STRING, `end`: STRING, "
    "age: INT, min_ttl: INT, max_ttl: INT>, "
    "alert: STRUCT<action: STRING, signature_id: BIGINT, signature: STRING>, "
    "http: STRUCT<hostname: STRING, url: STRING, http_user_agent: STRING>, "
    "tls: STRUCT<sni: STRING>>"
)

COUNTRY_CODES = "iso2 STRING, name STRING"

# Family name -> (declared schema, file format) for raw log locations.
FAMILIES = {
    "vpc": (VPC, "csv"),
    "vpc_extended": (VPC_EXTENDED, "parquet"),
    "waf": (WAF, "json"),
    "waf_export": (WAF_ENVELOPE, "json"),
    "cloudtrail": (CLOUDTRAIL, "json"),
    "cloudtrail_compact": (CLOUDTRAIL_COMPACT, "json"),
    "firewall": (FIREWALL, "json"),
}


def struct_type(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
